"""Feed configuration: the network's switches and their log formats."""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

FEEDS_CONF_KEY = "spark.switchtally.feeds"

SLOT_SECONDS = 600


@dataclass(frozen=True)
class Feed:
    """A switch's log feed: one ``psx_<code>_<slot>.<extension>`` file every ten minutes."""

    id_psx: int
    code: str
    extension: str
    delimiter: str
    units: str
    zone: str

    def __post_init__(self) -> None:
        if len(self.code) != 4 or self.extension not in ("txt", "csv"):
            raise ValueError(
                f"{self.file_pattern} needs a four-character code and txt or csv"
            )
        if self.units not in ("bits", "bytes"):
            raise ValueError(
                f"switch {self.code} must count bits or bytes, not {self.units}"
            )

    @property
    def file_pattern(self) -> str:
        return f"psx_{self.code}_*.{self.extension}"


# The six default switches. Etc/GMT time zone names invert the sign: Etc/GMT-5 is UTC+5.
DEFAULT_FEEDS = (
    Feed(0, "66.1", "txt", "|", "bits", "Etc/GMT-5"),
    Feed(1, "66.2", "txt", "|", "bits", "Etc/GMT-5"),
    Feed(2, "66.3", "txt", "|", "bits", "Etc/GMT-5"),
    Feed(3, "62.0", "csv", ",", "bytes", "Etc/GMT-6"),
    Feed(4, "69.0", "csv", ",", "bytes", "Etc/GMT-6"),
    Feed(5, "65.0", "csv", ",", "bytes", "Etc/GMT-6"),
)


def get_feeds(codes: Iterable[str] | None = None) -> tuple[Feed, ...]:
    """Return all feeds, or only those with the given switch codes.

    To override the defaults, set ``spark.switchtally.feeds`` to a JSON list of objects with
    the fields of ``Feed``.
    """
    feeds_json = SparkSession.active().conf.get(FEEDS_CONF_KEY, None)
    feeds = (
        tuple(Feed(**fields) for fields in json.loads(feeds_json))
        if feeds_json
        else DEFAULT_FEEDS
    )
    if codes is None:
        return feeds
    requested_codes = set(codes)
    unknown_codes = requested_codes - {feed.code for feed in feeds}
    if unknown_codes:
        raise ValueError(f"unknown switch codes: {', '.join(sorted(unknown_codes))}")
    return tuple(feed for feed in feeds if feed.code in requested_codes)
