import numpy as np
import pyarrow as pa
import pytest

from stridelake.llm.parcels import BucketShuffle
from tests.helpers import assert_rows_equal

FIELDS = {"value": np.int64}


@pytest.mark.parametrize(("fan_out", "shuffles"), [(64, 1), (8, 2), (3, 4)])
def test_each_bucket_receives_all_records_in_one_call(spark, fan_out, shuffles):
    shuffle = BucketShuffle(FIELDS, 50, fan_out)
    partitions = np.split(np.arange(3000), [0, 1, 700, 701, 2000])
    assert len(shuffle.widths) == shuffles
    packed = pa.Table.from_batches(
        shuffle.pack(values % 50, {"value": values}) for values in partitions
    )
    result = shuffle.deliver(
        spark.createDataFrame(packed),
        lambda records: pa.table({"values": [np.sort(records["value"])]}),
        "values array<bigint>",
    )
    assert_rows_equal(
        result, [(list(range(bucket, 3000, 50)),) for bucket in range(50)]
    )


def test_packed_row_count_is_bounded_with_millions_of_buckets():
    buckets = np.random.default_rng(0).integers(0, 25_000_000, 300_000)
    assert (
        len(BucketShuffle(FIELDS, 25_000_000, 8192).pack(buckets, {"value": buckets}))
        <= 5000
    )


def test_intermediate_shuffle_groups_are_balanced():
    shuffle = BucketShuffle(FIELDS, 400, 20)
    partitions = np.random.default_rng(1).integers(0, 400, (400, 500))
    packed = pa.Table.from_batches(
        shuffle.pack(buckets, {"value": buckets}) for buckets in partitions
    )
    record_counts = np.bincount(
        packed["address"], [len(values) // 8 for values in packed["value"].to_pylist()]
    )
    assert np.count_nonzero(record_counts) == 400 and record_counts.max() < 2 * 500
