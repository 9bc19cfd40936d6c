"""Randomised checks of the chunked running sums against a plain window."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobloom.operators.sequence import running_sum

rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 20), st.integers(-5, 5)),
    min_size=0,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, chunks=st.integers(1, 7))
def test_chunked_running_sum_equals_window(spark, data, chunks):
    df = spark.createDataFrame([(k, t, w, i) for i, (k, t, w) in enumerate(data)], "k int, t int, w int, i int")
    ours = running_sum(df, ["k"], ["t", "i"], "s", weight="w", chunks=chunks)
    frame = Window.partitionBy("k").orderBy("t", "i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    brute = df.withColumn("s", F.sum(F.col("w").cast("long")).over(frame))
    assert sorted(map(tuple, ours.collect()), key=repr) == sorted(map(tuple, brute.collect()), key=repr)
