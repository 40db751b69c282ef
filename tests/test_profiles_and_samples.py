import math
import re
import unicodedata
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import assert_same_rows
from wagecurve import Dataset
from wagecurve.operators.distribution import STRATUM_KEY, stratified_sample
from wagecurve.queries import audits
from wagecurve.schema import GROUP_KEY, SALARIES_SCHEMA, SALARY


@pytest.fixture(scope="module", params=["sample", "messy"])
def folder(request, data_root, messy_folder) -> str:
    return messy_folder if request.param == "messy" else f"{data_root}/sf0.01"


def find_title_variants(folder: str) -> list[tuple]:
    counts = Counter(
        row["job_title"] for row in brute_force.read_rows(folder, "salaries")
    )
    spellings = {}
    for title in counts.keys() - {None}:
        lowercased = unicodedata.normalize("NFKC", title).lower()
        spellings.setdefault(
            re.sub("[ \t\r\n]+", " ", lowercased).strip(" "), []
        ).append(title)
    return [
        (title, normalized, counts[title], max(sorted(titles), key=counts.get))
        for normalized, titles in spellings.items()
        for title in titles
        if len(titles) > 1
    ]


def test_spelling_variants(spark, folder):
    expected = find_title_variants(folder)
    assert expected
    assert_same_rows(audits.title_spelling_variants(spark, folder), expected)


def test_unified_means_group_by_canonical_title(spark, folder):
    canonical_titles = {
        title: canonical for title, _, _, canonical in find_title_variants(folder)
    }
    rows = brute_force.read_pairs(folder)
    for row in rows:
        row["spelling"] = row["job_title"]
        row["job_title"] = canonical_titles.get(row["spelling"], row["spelling"])
    expected = [
        (*key, len({row["spelling"] for row in group}), brute_force.mean(group))
        for key, group in brute_force.group_rows(rows, GROUP_KEY).items()
    ]
    assert_same_rows(
        audits.means_with_unified_titles(spark, folder).drop("n_salaries"), expected
    )


def test_column_profile(spark, folder):
    rows = brute_force.read_rows(folder, "salaries")
    profiles = audits.approx_column_profile(spark, folder).collect()
    assert [profile.column_name for profile in profiles] == SALARIES_SCHEMA.names
    for name, n_rows, n_null, n_empty, approx_distinct in profiles:
        values = [row[name] for row in rows]
        assert (n_rows, n_null, n_empty) == (
            len(values),
            values.count(None),
            values.count(""),
        )
        assert approx_distinct == pytest.approx(len(set(values) - {None}), rel=0.03)


def test_stratified_sample_is_uniform_deterministic_and_without_replacement(
    spark, folder
):
    population = [
        row for row in brute_force.read_pairs(folder) if row[SALARY] is not None
    ]
    strata = brute_force.group_rows(population, STRATUM_KEY)
    salaries, levels = Dataset(spark, folder).salaries_and_levels()
    sample = stratified_sample(salaries, levels).collect()

    assert_same_rows(
        [row[:6] for row in sample],
        [
            (*key, draw + 1, len(rows), len(rows) / min(len(rows), 20))
            for key, rows in strata.items()
            for draw in range(min(len(rows), 20))
        ],
    )
    columns = [*STRATUM_KEY, "id", "job_title", SALARY]
    sample_counts, population_counts = (
        Counter(brute_force.get_key(row, columns) for row in rows)
        for rows in (sample, population)
    )
    assert sample_counts <= population_counts
    for name in (SALARY, "id"):
        percentiles = [
            fmean(
                (peer[name] < row[name]) + (peer[name] == row[name]) / 2
                for peer in strata[brute_force.get_key(row, STRATUM_KEY)]
            )
            for row in sample
        ]
        assert fmean(percentiles) == pytest.approx(0.5, abs=1 / math.sqrt(len(sample)))
    assert_same_rows(stratified_sample(salaries.repartition(3), levels), sample)


def test_duplicate_rows_are_sampled_in_proportion_to_frequency(spark):
    salaries = spark.range(200 * 101).selectExpr(
        "id div 200 AS id",
        "id % 200 AS work_year",
        "'A' AS job_title",
        "'US' AS company_location",
    )
    # In each of the 200 strata, ID 0 matches 300 duplicate rows; the other 100 IDs match one each.
    levels = spark.range(-299, 101).selectExpr("greatest(id, 0) AS id", "'EN' AS level")
    sample = stratified_sample(salaries.withColumn(SALARY, F.lit(1)), levels).collect()
    assert len(sample) == 200 * 20
    assert fmean(row.id == 0 for row in sample) == pytest.approx(0.75, abs=0.025)
