"""Bounded-size summaries of a DataFrame's keys, used to prune partitions and filter store reads."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.schemas import SHEET_BUCKET

# Sheets with neighbouring ids share a bucket, since they tend to be polled and retired together.
SHEET_ID_RANGE_SIZE = 64
SHEET_BUCKETS = 256


def sheet_bucket() -> Column:
    return F.pmod(
        F.call_function("div", "sheet_id", F.lit(SHEET_ID_RANGE_SIZE)),
        F.lit(SHEET_BUCKETS),
    )


@dataclass(frozen=True)
class Scope:
    """Per-column filter ``conditions``, and the partition ``values`` used to prune folders."""

    conditions: dict[str, Column] = field(default_factory=dict)
    values: dict[str, set[str]] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame) -> "Scope":
        """Collect the sheet id range and buckets, plus the dates and poll time range if present."""
        agg_exprs = {
            "sheets": F.array(F.min("sheet_id"), F.max("sheet_id")),
            SHEET_BUCKET: F.collect_set(sheet_bucket()).cast("array<string>"),
        }
        if "rec_dt" in df.columns:
            agg_exprs["rec_dt"] = F.collect_set("rec_dt").cast("array<string>")
        if "poll_ts" in df.columns:
            agg_exprs["times"] = F.array(
                *[F.unix_micros(agg("poll_ts")) for agg in (F.min, F.max)]
            )
        stats = dict(zip(agg_exprs, df.agg(*agg_exprs.values()).first()))
        values = {
            name: set(stats[name]) for name in (SHEET_BUCKET, "rec_dt") if name in stats
        }

        in_bucket = sheet_bucket().isin(list(map(int, values[SHEET_BUCKET])))
        conditions = {
            "sheet_id": F.col("sheet_id").between(*stats["sheets"]) & in_bucket
        }
        if "rec_dt" in stats:
            dates = ", ".join(f"DATE '{date}'" for date in stats["rec_dt"]) or "NULL"
            conditions["rec_dt"] = F.expr(f"rec_dt IN ({dates})")
        if "times" in stats:
            bounds = [
                F.timestamp_micros(F.lit(bound).cast("long"))
                for bound in stats["times"]
            ]
            conditions["poll_ts"] = F.col("poll_ts").between(*bounds)
        return cls(conditions, values)

    def covers(self, folder: str) -> bool:
        """Return whether a folder may hold in-scope rows, based on its ``column=value`` segments."""
        segments = (segment.partition("=") for segment in folder.split("/"))
        return all(
            value in self.values.get(column, [value]) for column, _, value in segments
        )

    def narrow(self, df: DataFrame, columns: list[str]) -> DataFrame:
        """Filter ``df`` by the scope's conditions on the given columns."""
        for column in self.conditions.keys() & columns:
            df = df.where(self.conditions[column])
        return df
