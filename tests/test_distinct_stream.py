"""The stream of distinct ratings: repeats across batches, restarts, and memory that does not grow."""

import datetime

from reelstats.sources.tables import RATINGS_SCHEMA
from reelstats.streaming import jobs as S


def test_repeats_in_later_batches_are_dropped_without_operator_state(spark, scratch_dir):
    # Made-up rows; the second delivery repeats some of the first, and one comes late.
    day = lambda n: datetime.datetime(2020, 1, n)
    first = [(1, 1, 3.0, 5, "a", day(2)), (1, 1, 3.0, 5, "a", day(2)), (1, 2, None, None, None, day(3)), (4, 4, 1.0, 1, "b", None)]
    second = [first[0], first[2], first[3], (1, 1, 3.5, 5, "a", day(2)), (9, 9, 1.0, 1, "c", day(1)), (9, 9, 1.0, 1, "c", day(4))]
    for rows in (first, second, []):
        if rows:
            spark.createDataFrame(rows, RATINGS_SCHEMA).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = spark.readStream.schema(RATINGS_SCHEMA).parquet(f"{scratch_dir}/in")
        query = S.run_distinct(stream, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
        query.awaitTermination()
        assert not (query.lastProgress or {"stateOperators": []})["stateOperators"]
    got = [tuple(r) for r in S.read_distinct(spark, f"{scratch_dir}/out").collect()]
    assert len(got) == len(set(got)) and set(got) == set(first + second)
