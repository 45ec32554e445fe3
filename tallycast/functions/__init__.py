"""Native column expressions: number and date parsing, labels and error metrics."""
