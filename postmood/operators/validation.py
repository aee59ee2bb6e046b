"""Row checks that split input into accepted and quarantined rows.

Every check is a Column expression, so validation is a narrow projection;
only the conflicting-id check of training rows needs a grouping, done as an
aggregate over (id, row hash) that reduces repeats map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood import schemas
from postmood.operators.selection import is_filled

OK = "ok"
QUARANTINED = "quarantined"

# A decimal id: 1 to 20 ASCII digits, leading zeros allowed, no padding.
ID_PATTERN = r"^[0-9]{1,20}\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# Labels the corpus is allowed to carry: 0 negative, 4 positive.
KNOWN_LABELS = (0, 4)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, reason) if expr is None else expr.when(failed, reason)
    return expr


def _with_status(df: DataFrame, reason: Column) -> DataFrame:
    return df.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), OK).otherwise(QUARANTINED)
    )


def is_calendar_time(c: Column) -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss`` and a real date and time. The time
    part is checked by pattern and the date by a strict date parse, so no
    session time zone (and no daylight-saving gap) can affect the answer."""
    day = F.substring(c, 1, 10)
    parsed = F.try_to_date(day, "yyyy-MM-dd")
    return F.coalesce(
        c.rlike(TIME_PATTERN) & parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == day),
        F.lit(False),
    )


def landed_reason(cols: list[str] | None = None) -> Column:
    """First failing check of a landed row: ``missing``, ``bad_id``,
    ``bad_time``; null when the row is fine."""
    cols = cols or schemas.RAW_POST_COLUMNS
    missing = F.lit(False)
    for c in cols:
        missing = missing | ~is_filled(F.col(c))
    bad_id = ~F.col("id").rlike(ID_PATTERN) | ~F.col("user_id").rlike(ID_PATTERN)
    bad_time = ~is_calendar_time(F.col("created_at"))
    return _first_failure([(missing, "missing"), (bad_id, "bad_id"), (bad_time, "bad_time")])


def validate_landed(df: DataFrame) -> DataFrame:
    """Add ``reason`` and ``status`` (``ok`` or ``quarantined``) to landed rows."""
    return _with_status(df, landed_reason())


def validate_training(df: DataFrame) -> DataFrame:
    """Add ``reason`` and ``status`` to labelled corpus rows.

    Reasons in order: ``missing_label``, ``bad_label`` (not 0 or 4),
    ``missing_text``, ``conflicting_id`` (another row with the id differs in
    some column; exact repeats do not conflict).
    """
    cols = schemas.RAW_TRAINING_COLUMNS
    keyed = df
    # Distinct row versions per id; counted after a map-side reduction, so a
    # hot id costs one partial aggregate per task, not one task of all rows.
    versions = (
        keyed.groupBy("id")
        .agg(F.countDistinct(F.struct(*[F.col(c) for c in cols])).alias("_versions"))
        .filter(F.col("_versions") > 1)
        .select("id", F.lit(True).alias("_conflict"))
    )
    joined = keyed.join(versions, on="id", how="left")
    s = F.col("sentiment")
    reason = _first_failure(
        [
            (s.isNull(), "missing_label"),
            (~s.isin(*KNOWN_LABELS), "bad_label"),
            (~is_filled(F.col("tweet")), "missing_text"),
            (F.coalesce(F.col("_conflict"), F.lit(False)), "conflicting_id"),
        ]
    )
    return _with_status(joined.select(*cols, "_conflict"), reason).drop("_conflict")


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("status") == OK).drop("reason", "status")


def quarantined(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("status") == QUARANTINED)


def write_validated(spark, validated: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Write accepted rows (without reason and status) and quarantined rows
    (with their reason) to separate Parquet folders, replacing earlier
    output; the checked rows are persisted so the input is read once.
    Returns both folders read back as one table with ``reason`` and ``status``."""
    checked = validated.persist()
    try:
        accepted(checked).write.mode("overwrite").parquet(accepted_path)
        quarantined(checked).write.mode("overwrite").parquet(quarantine_path)
    finally:
        checked.unpersist()
    ok = spark.read.parquet(accepted_path).withColumn("reason", F.lit(None).cast("string")).withColumn(
        "status", F.lit(OK)
    )
    return ok.unionByName(spark.read.parquet(quarantine_path))
