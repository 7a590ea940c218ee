from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from rillwork.functions.catalog import register_scaled_hash, register_split_udtf
from rillwork.functions.numbers import band_low
from rillwork.functions.printing import format_double
from rillwork.functions.text import decode_utf8, pieces, scaled_hash, utf16_length
from rillwork.jobs.loads import print_table
from rillwork.operators.lateral import join_lateral, explode_tokens
from rillwork.operators.scans import FiniteSum
from rillwork.queries import backfills, basics, readings
from tests import brute_force, dirty_tables
from tests.comparing import assert_rows_equal, run_sql


def _evaluate(spark, values: list, data_type: str, expression) -> list:
    df = spark.createDataFrame(
        list(enumerate(values)), f"place INT, x {data_type}"
    ).select("place", expression)
    return [result for _, result in sorted(df.collect(), key=lambda row: row[0])]


@pytest.mark.parametrize(
    ("separator", "expected"),
    [
        (
            "_",
            {
                "": [""],
                "_": [],
                "__": [],
                "_a": ["", "a"],
                "a__": ["a"],
                "a__b": ["a", "", "b"],
                "a_b_a__": ["a", "b", "a"],
                None: None,
            },
        ),
        ("aa", {"aaa": ["", "a"], "aaaa": [], "baab": ["b", "b"]}),
        (r"\s*'\s*", {"it ' s'": ["it", "s"]}),
    ],
)
def test_split_drops_only_trailing_empty_tokens(spark, separator, expected):
    assert _evaluate(spark, list(expected), "STRING", pieces("x", separator)) == list(
        expected.values()
    )


def test_length_counts_utf16_code_units(spark):
    assert _evaluate(
        spark, ["", "abc", "é😀", "温度", None], "STRING", utf16_length("x")
    ) == [0, 3, 3, 2, None]


def test_scaled_hash_wraps_truncates_and_clamps(spark):
    expected = {
        "sensor_1": 1552401513,
        "": 0,
        "signup": -1110034783,
        "polygenelubricants": -(2**31),
        "é😀": 2456078,
        None: None,
    }
    register_scaled_hash(spark, "hash_under_test")
    for expression in (scaled_hash("x"), F.expr("hash_under_test(x)")):
        assert _evaluate(spark, list(expected), "STRING", expression) == list(
            expected.values()
        )
    assert _evaluate(spark, ["sensor_1", "a\0b"], "STRING", scaled_hash("x", 1)) == [
        1262115052,
        97 * 961 + 98,
    ]
    assert _evaluate(spark, ["sensor_1"], "STRING", scaled_hash("x", 1e30)) == [
        2**31 - 1
    ]


def test_decode_utf8_replaces_invalid_bytes_like_python(spark):
    rng = random.Random(0)
    # Synthetic input drawn from the boundaries of the UTF-8 byte ranges.
    boundary_bytes = bytes.fromhex(
        "41 80 8f 90 9f a0 bf c0 c2 df e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    values = [
        bytes(rng.choices(boundary_bytes, k=rng.randint(0, 6))) for _ in range(2000)
    ]
    assert _evaluate(spark, values, "BINARY", decode_utf8("x")) == [
        value.decode(errors="replace") for value in values
    ]


def test_format_double_uses_shortest_representation(spark):
    rng = random.Random(0)
    values = [
        0.0,
        -0.0,
        20.0,
        0.001,
        9.99e-4,
        9999999.0,
        1e7,
        2e23,
        8.41e21,
        2.82879384806159e17,
        math.nan,
        -math.inf,
        -1.7976931348623157e308,
    ]
    values += [
        float(f"{rng.randint(-999, 999)}e{rng.randint(-40, 40)}") for _ in range(1000)
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-25, 25) for _ in range(2000)]
    assert _evaluate(spark, values, "DOUBLE", format_double("x")) == [
        brute_force.double_text(value) for value in values
    ]


def test_band_low_rounds_toward_negative_infinity(spark):
    values = [20.0, 24.999, -0.1, -5.0, -1e-300, -0.0, 1e22]
    assert list(map(repr, _evaluate(spark, values, "DOUBLE", band_low("x", 5)))) == [
        "20.0",
        "20.0",
        "-5.0",
        "-5.0",
        "-5.0",
        "0.0",
        "1e+22",
    ]


@pytest.mark.parametrize("scale", [1, 1e-9, 1e13])
def test_sums_do_not_depend_on_partitioning(spark, scale):
    rng = random.Random(0)
    values = [rng.randint(-5000, 9000) / 100 * scale for _ in range(3000)]
    df = spark.createDataFrame(
        [(x,) for x in [*values, None, math.nan, math.inf]], "x DOUBLE"
    )
    finite_sum = FiniteSum(df, "x")
    agg_dfs = [
        finite_sum.of(df.repartition(num_partitions)).agg(*finite_sum.aggregates())
        for num_partitions in (1, 7)
    ]
    ((total, mean),) = {
        tuple(agg_df.select(finite_sum.total(), finite_sum.mean()).first())
        for agg_df in agg_dfs
    }
    assert abs(total - math.fsum(values)) <= math.ulp(total)
    assert abs(mean - statistics.mean(values)) <= 2 * math.ulp(mean)


def test_sum_of_single_value_is_exact_at_any_magnitude(spark):
    values = [1e-300, 1 / 3, 123456.789012, 9.9e10, 1.7e308]
    df = spark.createDataFrame([(value,) for value in values], "x DOUBLE")
    finite_sum = FiniteSum(df, "x")
    totals_df = finite_sum.of(df).select(finite_sum.total())
    assert sorted(row[0] for row in totals_df.collect()) == values


def test_printed_lines(spark, dirty_dir):
    def format_sensor(sensor):
        return "null" if sensor is None else sensor

    expected = [
        (
            "readings",
            seq,
            f"result> {format_sensor(sensor)},{brute_force.format_timestamp(epoch_s)},{brute_force.double_text(temperature)}",
        )
        for seq, sensor, epoch_s, temperature in dirty_tables.generate_table_rows(
            "sensor_readings"
        )
    ] + [
        (
            "changes",
            seq,
            f"({str(is_add).lower()},({format_sensor(sensor)},{brute_force.double_text(temperature)}))",
        )
        for seq, is_add, sensor, temperature in dirty_tables.generate_table_rows(
            "temp_changes"
        )
    ]
    assert_rows_equal(readings.printed_lines(spark, str(dirty_dir)), expected)


def test_printed_changelog(spark, dirty_dir):
    changes = run_sql(dirty_dir, backfills.MAXIMUM_HISTORY_SQL).to_pylist()
    expected = [
        (
            row["line_id"],
            row["step"],
            f"max> ({str(row['is_add']).lower()},{row['id']},{brute_force.double_text(row['max_temp'])})",
        )
        for row in changes
    ]
    assert_rows_equal(basics.printed_maxima(spark, str(dirty_dir)), expected)


def test_print_table_writes_to_files_or_stdout(spark, tmp_path, capsys):
    dirty_tables.deliver(tmp_path / "in", "temp_changes", [(1, True, "a", 20.0)])
    print_table(spark, str(tmp_path / "in"), label="seen")
    print_table(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert capsys.readouterr().out == "seen> (true,(a,20.0))\n"
    assert_rows_equal(spark.read.text(str(tmp_path / "out")), [("(true,(a,20.0))",)])


def test_lateral_join_is_consistent_across_table_function_types(spark):
    @F.udtf(returnType="piece STRING")
    class SplitOnDash:
        def eval(self, text):
            yield from ((token,) for token in text.split("-") if text != "-")

    df = spark.createDataFrame([(1, "a-b"), (2, "-"), (3, "c")], "n INT, text STRING")
    register_split_udtf(spark, "split at {dash}", "-")
    spark.udtf.register("halves", SplitOnDash)
    native_split = lambda text: F.transform(
        F.array_remove(F.split(text, "-"), ""),
        lambda token: F.struct(token.alias("piece")),
    )
    joined_dfs = [
        join_lateral(df, table_func, "text")
        for table_func in ("split at {dash}", "halves", SplitOnDash, native_split)
    ]
    for joined_df in [*joined_dfs, explode_tokens(df, "text", "-")]:
        assert_rows_equal(
            joined_df.select("n", "piece"), [(1, "a"), (1, "b"), (3, "c")]
        )
