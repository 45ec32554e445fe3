"""Fast model settings and fault injection helpers for tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql.streaming import DataStreamWriter

from tallycast.models.boosting import BoostingSettings
from tallycast.sources.files import Folder
from tallycast.sources.store import Store

# Enough trees to exercise every code path. The default settings are tested separately.
FAST_BOOSTING_SETTINGS = BoostingSettings(n_trees=3)


@contextmanager
def stopped_while_writing(table: str) -> Iterator[None]:
    """Inject and expect a failure after files are written for ``table`` but before the commit."""
    original_new_write = Folder.new_write

    @contextmanager
    def failing_new_write(folder: Folder, kind: str, **options) -> Iterator[Folder]:
        with original_new_write(folder, kind, **options) as target:
            yield target
            if f"/{table}/" in target.path:
                raise RuntimeError("simulated stop")

    with patch.object(Folder, "new_write", failing_new_write):
        with pytest.raises(Exception, match="simulated stop"):
            yield


@contextmanager
def stopped_after_the_batch() -> Iterator[None]:
    """Inject and expect a failure after a micro-batch is written but before it is checkpointed."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer: DataStreamWriter, write_batch):
        def write_and_fail(batch_df, batch_id: int) -> None:
            write_batch(batch_df, batch_id)
            raise RuntimeError("simulated stop")

        return original_foreach_batch(writer, write_and_fail)

    with patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch):
        with pytest.raises(Exception, match="simulated stop"):
            yield


def count_commits(store: Store, *table_names: str) -> list[int]:
    """Return the number of committed writes for each table."""
    return [len(store.table(name).folder.finished_writes()) for name in table_names]
