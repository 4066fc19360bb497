"""Age breakdowns of the population and of job seekers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    explode,
    forall,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
    transform,
    when,
)

from bassin.datasets import JOBSEEKERS, POPULATION
from bassin.functions.arithmetic import last_loaded_value_where, percent_change, ratio
from bassin.functions.periods import (
    calendar_month_window,
    parse_four_digit_year,
    value_at_month_offset,
)
from bassin.operators.frames import with_column_once
from bassin.operators.joins import lookup_join
from bassin.operators.latest import latest_per_key
from bassin.vocabulary import (
    CENSUS_TOTAL,
    POPULATION_MEASURE,
    MAIN_AGE_BANDS,
    MEN,
    TOTAL,
    WOMEN,
)

_BAND_COLUMNS = (
    "under_15",
    "from_15_to_24",
    "from_25_to_54",
    "from_55_to_64",
    "from_65",
)
_RAKING_TOLERANCE = 1e-8
_BISECTION_ITERATIONS = 52


def compute_age_structure(population: DataFrame) -> DataFrame:
    """Compute the population in the five main age bands and the dependency ratio per area, year and sex."""
    age = col("age")
    young, *working_age, elderly = map(col, _BAND_COLUMNS)
    bands = zip(MAIN_AGE_BANDS, _BAND_COLUMNS)
    return (
        population.withColumn("annee", parse_four_digit_year("time_period"))
        .dropna(subset=["geo", "annee", POPULATION.measure])
        .filter(col("rp_measure") == POPULATION_MEASURE)
        .filter(col("sex").isin(MEN, WOMEN, CENSUS_TOTAL) & age.isin(*MAIN_AGE_BANDS))
        .groupBy("geo", "annee", "sex")
        .agg(
            *(
                last_loaded_value_where(age == band, POPULATION.measure).alias(column)
                for band, column in bands
            )
        )
        .withColumn("dependency_ratio", ratio(young + elderly, sum(working_age)))
    )


def compute_jobseeker_age_shares(jobseekers: DataFrame) -> DataFrame:
    """Compute each age band's monthly share of job seekers and the change in its count over exactly twelve months."""
    group_keys = ["champ", "type_de_donnees", "categorie"]
    series_keys = [*group_keys, "age_detaille"]
    bands = jobseekers.dropna().filter(col("age_detaille") != TOTAL)
    counts = latest_per_key(
        bands.withColumnRenamed(JOBSEEKERS.measure, "jobseekers"),
        [*series_keys, "date"],
        ["jobseekers"],
    )
    totals = counts.groupBy(*group_keys, "date").agg(
        F.sum("jobseekers").alias("all_ages")
    )
    previous_year_count = value_at_month_offset(
        "jobseekers", -12, calendar_month_window(series_keys, "date")
    )
    return lookup_join(counts, totals, [*group_keys, "date"]).select(
        *counts.columns,
        ratio("jobseekers", "all_ages", scale=100).alias("share_pct"),
        percent_change("jobseekers", previous_year_count).alias("year_change_pct"),
    )


def rake_census(population: DataFrame) -> DataFrame:
    """Rake the sex-by-age cells of each complete census table to match its published marginal totals.

    With two sexes, raking has a single unknown: the factor applied to the male-to-female odds in
    every age band. The male total increases with it, so bisection finds it to full precision,
    even for tables on which iterative proportional fitting would converge very slowly.
    """
    band, odds_factor = col("band"), col("tilt")

    def build_cell(sex: str, observed: Column, fitted: Column) -> Column:
        return struct(
            lit(sex).alias("sex"),
            band.age.alias("age"),
            observed.alias("observed"),
            coalesce(fitted, observed).alias("fitted"),
        )

    fitted_men, fitted_women = _split_band_by_sex(band, odds_factor)
    return (
        with_column_once(
            _get_complete_census_tables(population),
            "tilt",
            when(~_matches_published_totals(), _solve_odds_factor()),
        )
        .withColumn("band", explode("bands"))
        .select(
            "geo",
            "time_period",
            inline(
                array(
                    build_cell(MEN, band.men, fitted_men),
                    build_cell(WOMEN, band.women, fitted_women),
                )
            ),
        )
    )


def _get_complete_census_tables(population: DataFrame) -> DataFrame:
    """Return the published `sex_ratio` and the age `bands` by sex for each area and period with no missing counts."""

    def get_count(sex: str, age: str) -> Column:
        return last_loaded_value_where(
            (col("sex") == sex) & (col("age") == age), POPULATION.measure
        )

    def build_band(age: str) -> Column:
        sex_codes = {"men": MEN, "women": WOMEN, "total": CENSUS_TOTAL}
        return struct(
            lit(age).alias("age"),
            *(get_count(sex, age).alias(name) for name, sex in sex_codes.items()),
        )

    return (
        population.dropna(subset=["geo", "time_period"])
        .filter(
            (col("rp_measure") == POPULATION_MEASURE) & (col(POPULATION.measure) > 0)
        )
        .groupBy("geo", "time_period")
        .agg(
            (get_count(MEN, CENSUS_TOTAL) / get_count(WOMEN, CENSUS_TOTAL)).alias(
                "sex_ratio"
            ),
            array(*map(build_band, MAIN_AGE_BANDS)).alias("bands"),
        )
        .filter("sex_ratio IS NOT NULL")
        .filter(
            forall("bands", lambda band: isnotnull(band.men + band.women + band.total))
        )
    )


def _get_band_columns() -> list[Column]:
    return [col("bands")[index] for index in range(len(MAIN_AGE_BANDS))]


def _split_band_by_sex(band: Column, odds_factor: Column) -> tuple[Column, Column]:
    """Split an age band's total between men and women after scaling the male-to-female odds by `odds_factor`."""
    scale = band.total / (band.men * odds_factor + band.women)
    return band.men * odds_factor * scale, band.women * scale


def _matches_published_totals() -> Column:
    bands = _get_band_columns()
    sex_ratio = col("sex_ratio")
    target_women = sum(band.total for band in bands) / (1 + sex_ratio)
    shares_of_target = [
        *((band.men + band.women) / band.total for band in bands),
        sum(band.men for band in bands) / (target_women * sex_ratio),
        sum(band.women for band in bands) / target_women,
    ]
    return forall(
        array(shares_of_target), lambda share: F.abs(share - 1) <= _RAKING_TOLERANCE
    )


def _solve_odds_factor() -> Column:
    """Bisect between the smallest and largest odds factors that would give a single band the overall sex ratio."""
    sex_ratio = col("sex_ratio")

    def build_interval(low: Column, high: Column) -> Column:
        return struct(
            low.alias("low"),
            (sqrt(low) * sqrt(high)).alias("middle"),
            high.alias("high"),
        )

    def bisect_interval(interval: Column, _: Column) -> Column:
        def add_male_surplus(acc: Column, band: Column) -> Column:
            scaled_men = band.men * interval.middle
            return acc + band.total * (scaled_men - sex_ratio * band.women) / (
                scaled_men + band.women
            )

        is_too_high = aggregate("bands", lit(0.0), add_male_surplus) > 0
        return when(
            is_too_high, build_interval(interval.low, interval.middle)
        ).otherwise(build_interval(interval.middle, interval.high))

    band_factors = transform("bands", lambda band: sex_ratio * band.women / band.men)
    initial_interval = build_interval(array_min(band_factors), array_max(band_factors))
    return aggregate(
        array_repeat(lit(0), _BISECTION_ITERATIONS),
        initial_interval,
        bisect_interval,
        lambda interval: interval.middle,
    )
