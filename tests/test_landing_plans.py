"""Physical plan tests for the cost of reading landing files."""

from pyspark.sql.functions import localtimestamp

from tests.building import batch_body, rows, sale
from tillhouse.sources import landing
from tillhouse.sources.scratch import materialize


def test_flattening_parses_each_file_once(spark, capsys):
    bodies = [
        ("full", batch_body(sale(1), sale(2))),
        ("empty", batch_body()),
        ("cut", "{"),
    ]
    files_df = spark.createDataFrame(bodies, "object_key string, body string")
    files_df = materialize(
        files_df.withColumn("last_modified", localtimestamp()), "landed"
    )
    records_df = landing.flatten_records(landing.parse_batches(files_df))
    records_df.explain()
    assert capsys.readouterr().out.count("from_json") == 1
    assert rows(records_df, "object_key", "record_pos") == [("full", 1), ("full", 2)]
