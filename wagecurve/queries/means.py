"""Queries that compute mean salaries and report on the means and the underlying records."""

from pyspark.sql import DataFrame, SparkSession

from wagecurve.operators import distribution, reports
from wagecurve.operators.means import cohort_means, mean_salaries
from wagecurve.operators.numbering import sort_and_number
from wagecurve.plans.means import rebuild_means
from wagecurve.schema import COHORT_KEY, GROUP_KEY, MEANS_TABLE, SALARY
from wagecurve.sources.csv_writer import export_csv
from wagecurve.sources.dataset import Dataset
from wagecurve.sources.scratch import materialize, new_scratch_path

SALARIES_WITH_LEVEL = """
SELECT job_title, work_year, company_location, salary_in_usd, level
FROM salaries JOIN experience_levels USING (id)
"""


def rebuild_mean_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the stored mean salary per job title, year, company location and level."""
    warehouse = Dataset(spark, folder).working_copy("salaries", "experience_levels")
    rebuild_means(warehouse)
    return warehouse.table(MEANS_TABLE).select(*GROUP_KEY, SALARY)


def sql_salary_levels(
    spark: SparkSession, folder: str, text: str = SALARIES_WITH_LEVEL
) -> DataFrame:
    """Run a SQL query on the salaries and levels; by default, join each salary to its level."""
    warehouse = Dataset(spark, folder).working_copy("salaries", "experience_levels")
    return warehouse.snapshot().sql(text)


def export_means_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Export the means to CSV sorted by group key and return them with their row numbers."""
    sorted_means = sort_and_number(
        _means(spark, folder).select(*GROUP_KEY, SALARY), GROUP_KEY
    )
    export_csv(sorted_means.drop("row_no"), new_scratch_path(spark, "export"))
    return sorted_means


def means_by_year_country_title(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean salary per job title, year and location, ignoring level, and export to CSV."""
    means = cohort_means(Dataset(spark, folder)["salaries"])
    means = materialize(means.select(*COHORT_KEY, "n_rows", "n_salaries", SALARY))
    export_csv(means, new_scratch_path(spark, "export"))
    return means


def means_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return a cube of yearly means over title, location and level, for drill-down."""
    return reports.yearly_rollup(_means(spark, folder))


def level_pay_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's means at the four levels and the ratios between consecutive levels."""
    return reports.level_pay_ratios(_means(spark, folder))


def level_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate self-reported levels against assessed levels."""
    return reports.level_crosstab(*Dataset(spark, folder).salaries_and_levels())


def market_rate_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each cohort's mean salary with its published market rates."""
    dataset = Dataset(spark, folder)
    return reports.compare_to_market(dataset["salaries"], dataset["market_rates"])


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10th, 25th, 50th, 75th and 90th salary percentiles for each group."""
    return distribution.salary_percentiles(
        *Dataset(spark, folder).salaries_and_levels()
    )


def salary_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return salaries above three times or below one third of their group's median."""
    return distribution.find_outliers(*Dataset(spark, folder).salaries_and_levels())


def cohort_peer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each salary that has a level with its cohort and its peers at the same level."""
    return distribution.peer_comparison(*Dataset(spark, folder).salaries_and_levels())


def stratified_salary_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample up to 20 salaries per year, location and level, with weights, and export to CSV."""
    salaries, levels = Dataset(spark, folder).salaries_and_levels()
    sample = materialize(distribution.stratified_sample(salaries, levels))
    export_csv(sample, new_scratch_path(spark, "export"))
    return sample


def _means(spark: SparkSession, folder: str) -> DataFrame:
    return mean_salaries(*Dataset(spark, folder).salaries_and_levels())
