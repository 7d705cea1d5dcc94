"""A landing zone that discovers new page files without relisting old ones.

A file stream lists every landed file on each micro-batch and skips zero-byte files. Each delivery
therefore lands in a new *arrival* folder, and the stream watches only the notification files:

    <root>/<arrival>/<client_id>/<batch_id>/<page_no>-<page_id>.json
    <root>/notices/<any name>.txt

A notification file contains the name of one arrival and is published after all its pages are
written, which also prevents reading partially written pages. Files are never moved or deleted.
"""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import exists, write_text_atomically
from funnelhouse.functions.text import strip
from funnelhouse.schemas import LEAD_PAGES
from funnelhouse.sources.lead_pages import read_page_files
from funnelhouse.sources.tables import empty_table

# Allows nested names such as '2024-03-01/0600', but not path traversal or glob patterns.
_ARRIVAL_NAME_PATTERN = r"\w[\w.=+-]{0,254}(?:/\w[\w.=+-]{0,254}){0,7}"


@dataclass(frozen=True)
class LandingZone:
    """The arrival folders and notification files under one root folder."""

    spark: SparkSession
    root: str
    # Caps the micro-batch size during a backlog, to limit reprocessing after a restart.
    arrivals_per_batch: int = 64

    def announce(self, arrival: str) -> None:
        """Write a notification file to signal that all pages of an arrival are written."""
        is_valid_name = re.fullmatch(_ARRIVAL_NAME_PATTERN, arrival, re.ASCII)
        if not (is_valid_name and exists(self.spark, self._at(arrival))):
            raise ValueError(f"no arrival under {self.root}: {arrival!r}")
        write_text_atomically(
            self.spark, self._at(f"notices/{uuid.uuid4().hex}.txt"), arrival
        )

    def notices(self) -> DataFrame:
        """Return a stream of `arrival` names. A malformed notification file fails the query."""
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.arrivals_per_batch
        )
        raw_df = reader.text(self._at("notices/*.txt"), wholetext=True)
        return raw_df.select(_extract_arrival_name())

    def announced(self) -> DataFrame:
        """Return each announced `arrival` with its earliest notification time as `announced_at`."""
        if not exists(self.spark, self._at("notices")):
            raise ValueError(f"nothing was ever announced under {self.root}")
        raw_df = self.spark.read.text(
            self._at("notices"), wholetext=True, pathGlobFilter="*.txt"
        )
        notifications = raw_df.select(
            _extract_arrival_name(), "_metadata.file_modification_time"
        )
        return notifications.groupBy("arrival").agg(
            F.min("file_modification_time").alias("announced_at")
        )

    def pages(self, notifications: DataFrame) -> DataFrame:
        """Read the pages for a batch of notifications, listing only their arrival folders."""
        folders = sorted({self._at(row.arrival) for row in notifications.collect()})
        if not folders:
            return empty_table(self.spark, LEAD_PAGES)
        return read_page_files(self.spark, *folders)

    def _at(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"


def _extract_arrival_name() -> Column:
    error = F.raise_error(F.concat(F.lit("names no arrival: "), "_metadata.file_path"))
    name = F.when(
        strip("value").rlike(rf"\A{_ARRIVAL_NAME_PATTERN}\z"), strip("value")
    ).otherwise(error)
    return name.alias("arrival")
