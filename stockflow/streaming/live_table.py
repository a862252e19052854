"""Base class for merge-on-read tables that are updated incrementally from a stream.

Rewriting a large table for every micro-batch does not scale, and rows can arrive arbitrarily late, so
no watermark can finalize results. Each micro-batch is therefore aggregated into its own small load, and
loads are merged with an associative, commutative fold. Whenever ``fan_in`` loads covering the same number
of micro-batches have accumulated, they are compacted into one. Each row is thus rewritten a logarithmic
number of times, and readers merge only a few loads. Commit markers are stored in a directory tree keyed
by each load's last micro-batch ID, so the active loads can be found without listing the full history.
"""

from __future__ import annotations

import textwrap
from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockflow.sinks.tables import ROWS, Load, LoadStore
from stockflow.storage import Folder

_DIGITS, _DIGITS_PER_LEVEL = 10, 2


class _BatchRange(NamedTuple):
    """A load and the inclusive range of micro-batch IDs that it covers."""

    first: int
    last: int
    name: str


class LiveTable(LoadStore, ABC):
    """A stream-updated table. Its checkpoint is stored in the table folder so both are retained or moved together."""

    fan_in = 8

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._spans: list[_BatchRange] = []

    def digest(self, batch_df: DataFrame) -> DataFrame:
        """Transform a micro-batch into the storage schema."""
        return batch_df

    @abstractmethod
    def fold(self, df: DataFrame) -> DataFrame:
        """Merge stored rows by key. The merge must be associative and commutative."""

    def present(self, df: DataFrame) -> DataFrame:
        """Transform merged rows into the table's output schema."""
        return df

    def store(self, load: Load, batch_df: DataFrame) -> None:
        """Write the outputs of one micro-batch."""
        load.write(self.fold(self.digest(batch_df)))

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that triggers every ``interval``, or by default stops after the available data."""
        self._spans = self._current()
        writer = stream_df.writeStream.foreachBatch(self._take)
        triggered_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.start(checkpointLocation=f"{self.path}/_checkpoint")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that arrived since the last checkpoint and return the table."""
        self.follow(stream_df).awaitTermination()
        if not self._spans:
            return self.present(
                self.fold(self.digest(self.spark.createDataFrame([], stream_df.schema)))
            )
        return self.read()

    def read(self) -> DataFrame:
        return self.present(self._folded(self._current()))

    def side_output(self, output_name: str, last_only: bool = False) -> DataFrame:
        """Read a side output, such as rejected files, from all micro-batches or only the latest."""
        batch_ranges = self._newest() if last_only else self._all()
        return self.read_loads(
            [r.name for r in batch_ranges if r.first == r.last], output_name
        )

    def published(self) -> list[str]:
        return sorted(
            name for names in self._markers_backwards(self._markers) for name in names
        )

    def exists(self) -> bool:
        return bool(self._newest())

    def superseded(self) -> list[str]:
        """Return the data folders of loads that have been compacted into a later load."""
        active_ranges = set(self._current())
        return [
            f"{self.path}/{r.name}/{ROWS}"
            for r in self._all()
            if r not in active_ranges
        ]

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._spans and batch_id <= self._spans[-1].last:
            # This replayed batch is already stored. Run it into a no-op sink so stateful operators can commit.
            batch_df.write.format("noop").mode("append").save()
        else:
            with self.new_load(_label(batch_id, batch_id)) as load:
                self.store(load, batch_df)
            self._spans.append(_BatchRange(batch_id, batch_id, load.name))
        self._compact()

    def _compact(self) -> None:
        while len(candidates := self._spans[-self.fan_in :]) == self.fan_in:
            if len({r.last - r.first for r in candidates}) > 1:
                return
            first_id = candidates[0].first
            last_id = candidates[-1].last
            with self.new_load(_label(first_id, last_id)) as load:
                load.write(self._folded(candidates))
            self._spans[-self.fan_in :] = [_BatchRange(first_id, last_id, load.name)]

    def _folded(self, batch_ranges: list[_BatchRange]) -> DataFrame:
        df = self.read_loads([r.name for r in batch_ranges], ROWS)
        return df if len(batch_ranges) == 1 else self.fold(df)

    def _all(self) -> list[_BatchRange]:
        return list(map(_parse_batch_range, self.published()))

    def _newest(self) -> list[_BatchRange]:
        """Return the loads that end at the latest committed micro-batch."""
        return list(
            map(
                _parse_batch_range,
                next(filter(None, self._markers_backwards(self._markers)), []),
            )
        )

    def _current(self) -> list[_BatchRange]:
        """Return the active loads: the widest ranges that together cover every micro-batch exactly once."""
        active_ranges, candidates = [], self._newest()
        while candidates:
            active_ranges.append(widest := min(candidates))
            candidates = (
                list(
                    map(
                        _parse_batch_range, self._batch_folder(widest.first - 1).names()
                    )
                )
                if widest.first
                else []
            )
        return active_ranges[::-1]

    def _marker_folder(self, name: str) -> Folder:
        return self._batch_folder(_parse_batch_range(name).last)

    def _batch_folder(self, batch_id: int) -> Folder:
        return Folder(
            self.spark,
            self._markers
            / "/".join(textwrap.wrap(f"{batch_id:0{_DIGITS}d}", _DIGITS_PER_LEVEL)),
        )

    def _markers_backwards(
        self, folder: Folder, remaining_digits: int = _DIGITS
    ) -> Iterator[list[str]]:
        """Yield each micro-batch's commit markers, newest batch first, listing folders lazily."""
        if not remaining_digits:
            yield folder.names()
            return
        for name in reversed(folder.names()):
            yield from self._markers_backwards(
                Folder(self.spark, folder / name), remaining_digits - _DIGITS_PER_LEVEL
            )


def _parse_batch_range(name: str) -> _BatchRange:
    return _BatchRange(*map(int, name.split("-")[:2]), name)


def _label(first_id: int, last_id: int) -> str:
    return f"{first_id:0{_DIGITS}d}-{last_id:0{_DIGITS}d}"
