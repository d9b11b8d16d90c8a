"""Landed feed responses: JSON envelope scan and record normalisation.

A response body is ``{"data": [record, ...]}``.  Records are parsed into
``map<string,string>`` so that an absent key and a key sent as JSON null stay
apart: an absent entity becomes '' but a null one stays null, and an absent
aggregate flag becomes false but a null one stays null.  Parsing runs inside
the scan tasks; only the later upsert shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.dates import year_month_parts
from voltaic.schemas import BODY_SCHEMA, FEEDS, RAW_COLUMNS, RECORD_FIELDS, FeedSpec


def _specs(feeds) -> list[FeedSpec]:
    if feeds is None:
        return list(FEEDS.values())
    if isinstance(feeds, (str, FeedSpec)):
        feeds = [feeds]
    return [f if isinstance(f, FeedSpec) else FEEDS[f] for f in feeds]


def spread(payloads: DataFrame) -> DataFrame:
    """Spread responses over all cores when the scan yields fewer tasks than cores.

    Parsing is CPU-bound per body and a few large bodies can sit in a
    handful of row groups; a large landed table already has many splits
    and is left as it is, so it never pays for this shuffle.
    """
    if payloads.isStreaming:
        return payloads
    target = payloads.sparkSession.sparkContext.defaultParallelism
    try:
        current = payloads.rdd.getNumPartitions()
    except Exception:
        return payloads
    return payloads.repartition(target, "payload_id") if current < target else payloads


def parse_records(payloads: DataFrame) -> DataFrame:
    """One row per element of each body's ``data`` array, with its 0-based position.

    Bodies without ``data`` or with an empty array give no rows.  A body that
    is not valid JSON fails the job (FAILFAST), rather than reading as empty.
    """
    body = F.from_json("body", BODY_SCHEMA, {"mode": "FAILFAST"})
    return spread(payloads).select("payload_id", "feed", "fetched_at", "status",
                                   F.posexplode(body["data"]).alias("position", "rec"))


def parse_texts(payloads: DataFrame) -> DataFrame:
    """As ``parse_records``, with each element's JSON as ``record``, and never failing.

    ``rec`` is null for an element that is no object.  A body that is not valid
    JSON gives one such row, at position -1, with the body as its record.
    """
    body = F.from_json("body", "data array<string>, broken string", {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"})
    keys, broken = ["payload_id", "feed", "fetched_at", "status"], F.col("_body.broken").isNotNull()
    # Bodies end before the explode: every record would carry a copy of its whole body.
    parsed = spread(payloads).select(*keys, "body", body.alias("_body")).select(
        *keys, broken.alias("_broken"), F.when(broken, F.array("body")).otherwise(F.col("_body.data")).alias("_texts"))
    # Fields leave an outer explode: from others, and from plain columns, Spark copies the parsing into its filters.
    elements = F.transform("_texts", lambda text: F.struct(text.alias("record"), F.from_json(text, "map<string,string>").alias("rec")))
    texts = parsed.select(*keys, "_broken", F.posexplode_outer(elements).alias("position", "_element")).where("position is not null")
    return texts.select(*keys, "_broken", F.when(F.col("_broken"), -1).otherwise(F.col("position")).alias("position"), "_element.record",
                        F.when(~F.col("_broken"), F.col("_element.rec")).alias("rec"))


def _measure_key(specs: list[FeedSpec]) -> Column:
    expr = None
    for spec in specs:
        cond = F.col("feed") == spec.name
        expr = F.when(cond, F.lit(spec.measure)) if expr is None else expr.when(cond, F.lit(spec.measure))
    return expr


def _field(name) -> Column:
    key = F.lit(name) if isinstance(name, str) else name
    return F.try_element_at(F.col("rec"), key)


def _present(name) -> Column:
    key = F.lit(name) if isinstance(name, str) else name
    return F.coalesce(F.map_contains_key(F.col("rec"), key), F.lit(False))


def flatten_payload_records(payloads: DataFrame) -> DataFrame:
    """Each record as text fields plus presence flags, for any status.

    ``NAME`` holds the JSON value as text (null for JSON null or absence) and
    ``has_NAME`` is true when the key is present, even with null.  ``measure``
    is the feed's own measure key.
    """
    recs = parse_records(payloads).withColumn("_mkey", _measure_key(list(FEEDS.values())))
    cols = [F.col("payload_id"), F.col("feed"), F.col("fetched_at"),
            F.col("position").cast("int").alias("position")]
    for name in RECORD_FIELDS:
        cols += [_field(name).alias(name), _present(name).alias(f"has_{name}")]
    cols += [_field(F.col("_mkey")).alias("measure"), _present(F.col("_mkey")).alias("has_measure")]
    return recs.select(*cols)


def normalise_records(payloads: DataFrame, feeds=None, *, on_bad_date: str = "fail",
                      keep_record: bool = False) -> DataFrame:
    """Records of status-200 responses in the raw schema, tagged with feed and payload.

    Records whose ``entity_code`` is absent, null or empty are skipped before
    their date is read.  ``on_bad_date='fail'`` raises on a kept record whose
    date does not give an integer year and month; ``'flag'`` keeps it with
    null year and month and ``date_ok`` false, for quarantine.  ``keep_record``
    adds each record's text, its fields and whether its measure is a number
    (``value_ok``); what is no record at all then counts as one without a date.
    """
    specs = _specs(feeds)
    names = [s.name for s in specs]
    src = payloads.where((F.col("status") == 200) & F.col("feed").isin(names))
    recs = (parse_texts(src).where(F.col("rec").isNull() | (_field("entity_code") != "")) if keep_record
            else parse_records(src).where(_field("entity_code") != ""))
    year, month = year_month_parts(_field("date"))
    date_ok = year.isNotNull() & month.isNotNull()
    if on_bad_date == "fail":
        year = F.when(~date_ok, F.raise_error(F.concat(
            F.lit("unparseable date in payload "), F.col("payload_id").cast("string"),
            F.lit(" at record "), F.col("position").cast("string"), F.lit(": "),
            F.coalesce(_field("date"), F.lit("<absent>"))))).otherwise(year)
    elif on_bad_date != "flag":
        raise ValueError("on_bad_date must be 'fail' or 'flag'")
    series = None
    for spec in specs:
        label = F.coalesce(_field("series"), F.lit("")) if spec.by_source else F.lit(spec.constant_series)
        cond = F.col("feed") == spec.name
        series = F.when(cond, label) if series is None else series.when(cond, label)
    cols = [
        F.col("feed"), F.col("payload_id"),
        _field("entity_code").alias("country_code"),
        F.when(_present("entity"), _field("entity")).otherwise(F.lit("")).alias("country_name"),
        year.alias("year"), month.alias("month"),
        series.alias("series_name"),
        _field(_measure_key(specs)).try_cast("double").alias("value"),
        F.when(_present("is_aggregate_series"), _field("is_aggregate_series").try_cast("boolean"))
         .otherwise(F.lit(False)).alias("is_aggregate_series"),
        F.col("fetched_at"),
    ]
    if on_bad_date == "flag":
        cols += [date_ok.alias("date_ok"), _field("date").alias("date_text")]
    if keep_record:
        measure = _field(_measure_key(specs))
        cols += ["record", F.col("position").cast("int").alias("position"), F.col("rec").alias("fields"),
                 (measure.isNull() | measure.try_cast("double").isNotNull()).alias("value_ok")]
    return recs.select(*cols)


def normalise_feed(payloads: DataFrame, feed) -> DataFrame:
    """Records of one feed in exactly the eight raw columns."""
    return normalise_records(payloads, feed).select(*RAW_COLUMNS)
