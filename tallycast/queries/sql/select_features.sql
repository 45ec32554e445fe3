SELECT * EXCLUDE (split) FROM $split_ordered
