"""A Bloom filter of revoked tokens, small enough to distribute to gateways.

The filter is a table of `(shard, bits)`. A token's shard is its `xxhash64` modulo the number of shards.
For each hash index `i`, its bit position is `xxhash64(token, i)` modulo the shard's length in bits,
counted from the least significant bit of the first byte. Shards are built and queried independently,
so no machine needs to hold the whole filter.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    conv,
    explode,
    getbit,
    lit,
    octet_length,
    pmod,
    shiftright,
    substr,
    substring,
    xxhash64,
)

from doorward.plans.joins import lookup_join
from doorward.sources import files

# Together these give a false positive rate of about 0.1%.
BITS_PER_TOKEN = 14
NUM_HASHES = 8
# The size of the bitmaps that `bitmap_construct_agg` builds.
_MAX_SHARD_BYTES = 4096
_BYTES_PER_FILE = 64 * 2**20


def build_bloom_filter(sessions: DataFrame) -> DataFrame:
    """Build a Bloom filter of all tokens whose session is not active, regardless of expiry."""
    revoked_tokens = sessions.where("active IS NOT TRUE").select("token")
    total_bytes = max(ceil(revoked_tokens.count() * BITS_PER_TOKEN / 8), 64)
    num_shards = ceil(total_bytes / _MAX_SHARD_BYTES)
    shard_bytes = ceil(total_bytes / num_shards)
    set_bits = revoked_tokens.select(
        _token_shard(lit(num_shards)),
        explode(array(*_bit_positions(lit(shard_bytes)))).alias("bit"),
    )
    all_shards = sessions.sparkSession.range(num_shards).toDF("shard")
    return (
        set_bits.unionByName(all_shards, allowMissingColumns=True)
        .groupBy("shard")
        .agg(substring(bitmap_construct_agg("bit"), 1, shard_bytes).alias("bits"))
        .repartition(ceil(total_bytes / _BYTES_PER_FILE), "shard")
    )


def save_bloom_filter(bloom: DataFrame, path: str) -> DataFrame:
    """Write the filter to `path` unless an earlier run already did, then read it back."""
    # Dictionary encoding does not help random bits, and column statistics would copy shards into the Parquet footer.
    write_options = {
        "parquet.enable.dictionary": "false",
        "parquet.column.statistics.enabled": "false",
    }
    files.write_once(
        bloom.sparkSession, path, bloom.write.options(**write_options).parquet
    )
    return bloom.sparkSession.read.schema(bloom.schema).parquet(path)


def screen_tokens(bloom: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add a `maybe_revoked` flag for each `token`. It is true for every revoked token, with rare false positives."""
    with_bitmaps = lookup_join(
        tokens.withColumn("shard", _token_shard(lit(bloom.count()))), bloom, ["shard"]
    )
    all_bits_set = lit(True)
    for bit in _bit_positions(octet_length("bits")):
        byte = conv(
            F.hex(substr("bits", shiftright(bit, 3).cast("int") + 1, lit(1))), 16, 10
        ).cast("int")
        all_bits_set &= getbit(byte, (bit % 8).cast("int")) == 1
    return with_bitmaps.select(*tokens.columns, all_bits_set.alias("maybe_revoked"))


def _token_shard(num_shards: Column) -> Column:
    return pmod(xxhash64("token"), num_shards).alias("shard")


def _bit_positions(shard_bytes: Column) -> list[Column]:
    return [
        pmod(xxhash64("token", lit(hash_index)), shard_bytes * 8)
        for hash_index in range(NUM_HASHES)
    ]
