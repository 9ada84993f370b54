"""The number of quotes aggregated per task must stay bounded as the table grows."""

import pyarrow.parquet as pq

from staplewatch.plans import builds, inputs_sql, serving
from staplewatch.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    append_source_file,
    make_quote,
    get_input_files,
)


def test_staple_study_splits_large_file_into_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        builds, "ROLL_UP_SETTINGS", dict.fromkeys(builds.ROLL_UP_SETTINGS, "20k")
    )
    # Generate one synthetic quote per series.
    prices = [make_quote(admin1=f"R{n}", price=1 + n / 7) for n in range(4000)]
    for table in dict(prices=prices, weather_daily=[], cpi=[]).items():
        append_source_file(tmp_path, *table)
    [file] = (tmp_path / "prices.parquet").glob("*.parquet")
    pq.write_table(pq.read_table(file), file, row_group_size=250)
    serving.staple_study(spark, str(tmp_path), tmp_path / "warehouse")
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert len(get_input_files(warehouse.read("prices_clean"))) >= 3
    assert_matches_sql(warehouse.read(builds.MART), inputs_sql.MART, str(tmp_path))
