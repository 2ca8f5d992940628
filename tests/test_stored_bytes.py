"""Test that stored tables compress well, even when they consist mostly of hashed keys."""

from ledgermart.functions.keys import surrogate_key
from ledgermart.sources import files
from ledgermart.sources.warehouse import MARTS


def test_hashed_keys_compress_well_below_text_size(spark, warehouse):
    keys_df = spark.range(50_000).select(surrogate_key("id").alias("key"))
    warehouse.write(MARTS, "keys", keys_df)
    warehouse.amend(MARTS, "keys", keys_df, "key")
    assert files.get_folder_size(spark, warehouse.path(MARTS, "keys")) < 2 * 50_000 * 22
