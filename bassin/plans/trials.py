"""Trial runs of the build jobs in scratch space. The tables have no consumers, so failed checks only warn."""

from pyspark.sql import DataFrame, SparkSession

from bassin.plans import jobs
from bassin.plans.build import QualityGate


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.monthly_refresh(spark, data_dir, gate=QualityGate.WARN)


def annual_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.annual_refresh(spark, data_dir, gate=QualityGate.WARN)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.full_refresh(spark, data_dir, gate=QualityGate.WARN)


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.initial_load(spark, data_dir, gate=QualityGate.WARN)


def monthly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.monthly_cycle(spark, data_dir, gate=QualityGate.WARN)
