"""Duplicate detection queries that run on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratamart.matching import identity
from stratamart.matching.master import CustomerMaster
from stratamart.plans.cleaning import read_cleaned
from stratamart.plans.star import StarSchema
from stratamart.schemas import CUSTOMERS, DEMOGRAPHICS
from stratamart.session import new_scratch_folder
from stratamart.sources.parquet import read_table


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer id to a group of ids linked by shared customer numbers."""
    return identity.resolve_identities(read_table(spark, data_dir, CUSTOMERS))


def similar_customers(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find likely duplicate customers: same last name and birth date, similar first name."""
    return identity.find_likely_duplicates(
        read_cleaned(spark, data_dir, CUSTOMERS),
        read_cleaned(spark, data_dir, DEMOGRAPHICS),
        max_edits,
    )


def customer_master(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Merge linked accounts into one master record per customer, counting each sale once."""
    master = CustomerMaster(spark, new_scratch_folder(spark, "customer-master"))
    records = read_table(spark, data_dir, CUSTOMERS)
    master.build(records, StarSchema.over_folder(spark, data_dir), max_edits)
    return master.records()
