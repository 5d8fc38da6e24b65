"""Candidate-side jobs over applications: contact keys, repeats and identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirepulse.functions.text import is_form_template, phone_key
from hirepulse.plans.dimensions import strip_ws
from hirepulse.session import ensure_checkpoint_dir
from hirepulse.sources.tables import read_dimension


def email_key_ws(c: str) -> F.Column:
    """E-mail trimmed of any white space and lower-cased; null if empty or without '@'."""
    e = F.lower(strip_ws(F.col(c)))
    return F.when((F.length(e) > 0) & (F.instr(e, "@") > 0), e)


def contact_keys(apps: DataFrame) -> DataFrame:
    """Add ``is_template``, ``email_key`` and ``phone_key`` (keys null for templates)."""
    template = is_form_template()
    return (
        apps.withColumn("is_template", template)
        .withColumn("email_key", F.when(~F.col("is_template"), email_key_ws("email")))
        .withColumn("phone_key", F.when(~F.col("is_template"), phone_key("phone_number")))
    )


def applicant_contact_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised e-mail and phone keys per application, with template rows flagged."""
    apps = contact_keys(read_dimension(spark, data_dir, "application"))
    full_name = F.when(
        ~F.col("is_template"), F.concat_ws(" ", strip_ws(F.col("first_name")), strip_ws(F.col("last_name")))
    )
    return apps.select(
        "id", "user_id", "job_id", "email_key", "phone_key", "is_template", full_name.alias("full_name")
    )


def latest_application_per_candidate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One application per candidate and job: the most recently modified submission."""
    apps = read_dimension(spark, data_dir, "application").where(
        ~is_form_template() & F.col("job_id").isNotNull()
    )
    latest = F.max(F.struct("last_modified_date", "created_date", "id", "status", "score"))
    out = apps.groupBy("user_id", "job_id").agg(latest.alias("a"), F.count(F.lit(1)).alias("submissions"))
    return out.select(
        "user_id", "job_id", "a.id", "a.status", "a.score", "a.created_date", "submissions"
    )


def _label_sum() -> F.Column:
    """Sum of all labels, exact at any size; labels only decrease, so an unchanged sum means no change."""
    return F.sum(F.col("label").cast("decimal(38,0)"))


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Smallest node id of each node's component in a bipartite node-key graph.

    ``edges`` holds ``(node, key)`` pairs and ``nodes`` every ``node``. Labels
    start as the node id. Each round a node takes the least label seen through
    any shared key, then the label of its label (pointer jumping, valid because
    a label is itself a node of the same component with a label no greater),
    which shortens long chains to about logarithmically many rounds. Labels
    never grow, so the loop ends when a round leaves their sum unchanged. Each
    round's labels are checkpointed to the shared folder, so lineage stays
    short and a lost executor never replays earlier rounds.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select("node", "key").distinct().checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    total = labels.agg(_label_sum()).first()[0]
    while True:
        key_min = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("kl"))
        node_min = edges.join(key_min, "key").groupBy("node").agg(F.min("kl").alias("nl"))
        stepped = labels.join(node_min, "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        hops = stepped.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        labels = (
            stepped.join(hops, "label", "left")
            .select("node", F.least("label", F.coalesce("hop", "label")).alias("label"))
            .checkpoint()
        )
        new_total = labels.agg(_label_sum()).first()[0]
        if new_total == total:
            return labels
        total = new_total


def applicant_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate accounts linked transitively through shared e-mail or phone keys."""
    apps = contact_keys(read_dimension(spark, data_dir, "application")).where(~F.col("is_template"))
    keyed = apps.select(
        F.col("user_id").alias("node"),
        F.explode(
            F.array(
                F.concat(F.lit("e:"), F.col("email_key")), F.concat(F.lit("p:"), F.col("phone_key"))
            )
        ).alias("key"),
    ).where(F.col("key").isNotNull())
    nodes = apps.select(F.col("user_id").alias("node")).where(F.col("node").isNotNull())
    labels = connected_components(keyed, nodes)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("user_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )
