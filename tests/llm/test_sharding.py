import numpy as np
from pyspark.sql import functions as F

from moodwire.llm.sharding import jump_hash, shard_of, with_slots, write_shards


def one_jump(key, shards):
    b, j = -1, 0
    while j < shards:
        b, key = j, (key * 2862933555777941757 + 1) % 2 ** 64
        j = int((b + 1) * (float(1 << 31) / ((key >> 33) + 1)))
    return b


def test_equals_the_published_loop_and_moves_only_to_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 2 ** 63, 5000).astype(np.uint64)
    eight, nine = jump_hash(keys, 8), jump_hash(keys, 9)
    assert eight.tolist() == [one_jump(int(k), 8) for k in keys]
    assert set(nine[eight != nine]) == {8} and abs((eight != nine).mean() - 1 / 9) < 0.02
    assert np.bincount(eight).min() > 500


def test_slots_have_no_gap_and_shards_can_be_written(spark, work_dir):
    rows = spark.range(-500, 2500).withColumn("text", F.lit("same")).unionByName(
        spark.createDataFrame([(None, None), (None, "x"), (7, "again")], "id long, text string"))
    slots = with_slots(rows.withColumn("shard", shard_of(F.col("id"), 3)), "id").collect()
    for shard in range(3):
        own = sorted(r.slot for r in slots if r.shard == shard)
        assert own == list(range(len(own))) and own
    assert len(slots) == 3003
    write_shards(rows, "id", 3, f"{work_dir}/shards")
    assert spark.read.parquet(f"{work_dir}/shards").count() == 3003
    assert with_slots(rows.where("id > 9999").withColumn("shard", shard_of(F.col("id"), 3)), "id").count() == 0
