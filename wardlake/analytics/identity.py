"""Patient identity resolution: cluster the patient IDs that belong to the same person.

To avoid pairwise comparisons, each ID is linked to the smallest ID that shares an identifier
with it. This yields the same connected components with a linear number of edges.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.text import lower_label
from wardlake.operators.graph import connected_components
from wardlake.operators.joins import lookup
from wardlake.sources.datasets import read_dataset

IDENTIFIER_COLUMNS = ["email", "insurance_no"]


def assign_person_ids(patients: DataFrame) -> DataFrame:
    """Map each `patient_id` to the smallest ID connected to it through shared identifiers."""
    identifiers = (
        patients.unpivot("patient_id", IDENTIFIER_COLUMNS, "kind", "value")
        .withColumn("value", lower_label("value"))
        .filter(F.col("value") != "")
    )
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(F.min("patient_id").alias("target"), F.max("patient_id").alias("greatest"))
        .filter(F.col("target") < F.col("greatest"))
    )
    edges = lookup(identifiers, shared_identifiers, ["kind", "value"], "inner")
    components = connected_components(edges.withColumnRenamed("patient_id", "source"))
    return (
        patients.select("patient_id")
        .distinct()
        .join(components.withColumnRenamed("node", "patient_id"), "patient_id", "left")
        .select("patient_id", F.coalesce("component", "patient_id").alias("person_id"))
    )


def build_identity_clusters(patients: DataFrame) -> DataFrame:
    """Return each `patient_id` with its `person_id` and the number of IDs in that cluster."""
    person_ids = assign_person_ids(patients)
    cluster_sizes = person_ids.groupBy("person_id").agg(F.count("*").alias("id_count"))
    return lookup(person_ids, cluster_sizes, ["person_id"])


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every patient ID to a person ID so that duplicate registrations are counted once.

    IDs that share an email or insurance number are linked, and links are transitive.
    """
    return build_identity_clusters(read_dataset(spark, data_dir, "patients"))
