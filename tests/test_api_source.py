"""The REST feed source with a local file transport (no network)."""

import json
import os

import pytest

from voltaic.sources.api import fetch_feeds, land_responses
from voltaic.sources.payloads import normalise_records


def test_fetch_lands_one_row_per_feed(spark, tmp_folder):
    # Made-up response bodies standing in for the API.
    folder = os.path.join(tmp_folder, "responses")
    os.makedirs(folder)
    body = {"data": [{"entity": "Aland", "entity_code": "AAA", "date": "2024-01-01", "series": "Solar",
                      "is_aggregate_series": False, "generation_twh": 1.5}]}
    with open(os.path.join(folder, "generation.json"), "w") as f:
        json.dump(body, f)
    df = fetch_feeds(spark, "https://api.invalid/v1", "not-a-real-key", ["generation", "demand"],
                     transport="file", folder=folder)
    rows = {r.feed: r for r in df.collect()}
    assert rows["generation"].status == 200 and rows["demand"].status == 404
    assert json.loads(rows["generation"].body) == body
    land_responses(df, os.path.join(tmp_folder, "landed"))
    landed = spark.read.parquet(os.path.join(tmp_folder, "landed"))
    recs = normalise_records(landed).collect()
    assert [(r.country_code, r.year, r.month, r.value) for r in recs] == [("AAA", 2024, 1, 1.5)]


def test_only_the_key_is_sent():
    """The request carries no parameter of the library's own."""
    from voltaic.sources import api
    sent = []

    def transport(url, params, timeout):
        sent.append((url, params))
        return 200, "{}"

    reader = api.FeedReader({"base_url": "https://api.invalid/v1/", "api_key": "not-a-real-key"})
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(api, "_resolve", lambda *_: transport)
        rows = [row for part in reader.partitions() for row in reader.read(part)]
    assert [r[1] for r in rows] == list(api.FEED_ENDPOINTS)
    assert sent == [("https://api.invalid/v1" + path, {"api_key": "not-a-real-key"}) for path in api.FEED_ENDPOINTS.values()]
