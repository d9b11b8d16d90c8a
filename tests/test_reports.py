"""Serving queries: filters, bounds, orderings and unit options."""

import datetime as dt
import os

from voltaic.operators import marts
from voltaic.schemas import COUNTRIES_SCHEMA
from voltaic.sources.tables import read_csv_dimension

COLS = ("country_code string, country_name string, region string, year_month date, total_renewable_gwh double, "
        "total_fossil_gwh double, total_nuclear_gwh double, total_production_gwh double, "
        "avg_monthly_renewable_twh double, avg_monthly_fossil_twh double, avg_monthly_total_twh double, "
        "renewable_share_pct double")


def production(spark):
    # Invented production rows: names with Unicode letters and a null share.
    rows = [("AAA", "Ørosuna", "R1", dt.date(2024, 1, 1), 1.0, 2.0, None, 3.0, 1.0, 2.0, 3.0, 33.33),
            ("AAA", "Ørosuna", "R1", dt.date(2024, 2, 1), 2.0, 2.0, None, 4.0, 2.0, 2.0, 4.0, 50.0),
            ("BBB", "Éurtelmark", "R2", dt.date(2024, 2, 1), None, 5.0, None, 5.0, None, 5.0, 5.0, None),
            ("CCC", "Valmor", "R2", dt.date(2024, 1, 1), 9.0, 1.0, None, 10.0, 9.0, 1.0, 10.0, 90.0)]
    return spark.createDataFrame(rows, COLS)


def test_csv_dimension_reads_with_declared_types(spark, tmp_folder):
    path = os.path.join(tmp_folder, "countries.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("code,name,region\nAAA,Ørosuna,Western Littoral\nBBB,Valmor,Eastern Steppe\n")
    df = read_csv_dimension(spark, path, COUNTRIES_SCHEMA)
    assert df.schema == COUNTRIES_SCHEMA
    assert [tuple(r) for r in df.orderBy("code").collect()] == [("AAA", "Ørosuna", "Western Littoral"),
                                                                 ("BBB", "Valmor", "Eastern Steppe")]


def test_production_summary_unit_option(spark):
    share = spark.createDataFrame([("AAA", "A", "R", dt.date(2024, 1, 1), 1.5, None, None, 1.5, 100.0)],
                                  "country_code string, country_name string, region string, period date, "
                                  "renewable_twh double, fossil_twh double, nuclear_twh double, total_twh double, "
                                  "renewable_share_pct double")
    r = marts.production_summary(share, convert_units=True).first()
    assert r.total_renewable_gwh == 1500.0 and r.avg_monthly_renewable_twh == 1.5
