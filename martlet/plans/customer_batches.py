"""Customer sign-up and change batches, each applied only if all its rows pass.

Batches are tried in ascending ``batch_id`` against the accounts left by
the accepted batches before them.  A batch passes when every row has its
required fields within their text limits, no customer id has two differing
rows in the batch, and no email (compared exactly) is held by another
customer id in the batch or in the accounts.  An accepted row replaces all
stored rows of its customer id.

Only the stored-email rule depends on earlier batches.  It is decided in rounds from
bounds on who may hold an email before each batch:

* A customer *certainly* holds it from an accepted row that gives it on, until the next row of theirs
  in an accepted or undecided batch that gives another.
* A customer *possibly* holds it from such a row in an accepted or undecided batch on, until their
  next accepted row.

A batch is rejected if another customer certainly holds one of its emails, and accepted if none
possibly does.  Of the undecided batches the first always has a certain outcome, and one decision
settles many others: if a hundred batches want one email, the first to get it rejects the rest at once.
Both bounds are running sums over the batches, so no two customers or batches are ever paired.
Rounds are written to a work folder, and a stopped run resumes after the last one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.operators.batches import ACCEPTED, REJECTED, UNDECIDED, exclusive_running_sum
from martlet.session import materialize, scratch_path, shared_dir
from martlet.sources import snapshots
from martlet.sources.tables import load_table
from martlet.specs import CUSTOMERS

B = "batch_id"
COLS = CUSTOMERS.names


@dataclass
class CustomerBatchRun:
    verdicts: DataFrame
    customers: DataFrame
    version: str


def _static_failures(rows: DataFrame) -> DataFrame:
    """Batches that fail a rule decided by the batch alone."""
    required = ["first_name", "last_name", "email", "city", "state", "join_date"]
    bad_row = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required] + [
        F.coalesce(F.length(c) > n, F.lit(False)) for c, n in CUSTOMERS.text_limits
    ])
    by_row = rows.where(bad_row).select(B)
    by_id = rows.groupBy(B, "customer_id").count().where(F.col("count") > 1).select(B)
    by_email = (
        rows.where(F.col("email").isNotNull()).select(B, "email", "customer_id").distinct()
        .groupBy(B, "email").count().where(F.col("count") > 1).select(B)
    )
    return by_row.unionByName(by_id).unionByName(by_email).distinct()


def _spans(rows: DataFrame) -> DataFrame:
    """Each row of ``rows`` with ``changes`` and ``replaced``: the next place where its customer certainly may
    have another email, and where they have been accepted again.

    ``rows`` are what is stored (place 0) and the rows of accepted and undecided batches: ``customer_id``,
    ``place``, ``email`` and ``accepted``.
    """
    own = Window.partitionBy("customer_id").orderBy("place")
    later = Window.partitionBy("customer_id").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    # Stored copies of one customer may differ, so what follows them counts as another email.
    moments = rows.groupBy("customer_id", "place", "accepted").agg(F.min("email").alias("first"), F.max("email").alias("last"), F.count("email").alias("given"), F.count(F.lit(1)).alias("all"))
    one = F.when((F.col("given") == F.col("all")) & (F.col("first") == F.col("last")), F.col("first"))
    moments = moments.withColumn("one", one).withColumn("same", F.coalesce(F.lag("one").over(own) == F.col("one"), F.lit(False)))
    ends = moments.select("customer_id", "place", F.min(F.when(~F.col("same"), F.col("place"))).over(later).alias("changes"),
                          F.min(F.when(F.col("accepted"), F.col("place"))).over(later).alias("replaced"))
    return rows.join(ends, ["customer_id", "place"])


def _holders(rows: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe (``email``, ``customer_id``, ``place``): whether another customer certainly, and possibly, holds the email there."""
    spans = _spans(rows).where(F.col("email").isNotNull())
    sure, zero = F.col("accepted").cast("int"), F.lit(0)
    steps = F.explode(F.array(
        F.struct(F.col("place").alias("at"), sure.alias("certain"), F.lit(1).alias("possible")),
        F.struct(F.col("changes").alias("at"), (-sure).alias("certain"), zero.alias("possible")),
        F.struct(F.col("replaced").alias("at"), zero.alias("certain"), F.lit(-1).alias("possible"))))
    moves = spans.select("email", "customer_id", steps.alias("step")).select("email", "customer_id", "step.*").where(F.col("at").isNotNull())
    asked = probes.select("email", "customer_id", F.col("place").alias("at"), zero.alias("certain"), zero.alias("possible"))
    # One total for all customers of an email, and one for each of them, to be taken off.
    keyed = moves.unionByName(asked).withColumn("owner", F.explode(F.array(F.lit(None).cast("bigint"), F.col("customer_id"))))
    points = materialize(keyed.groupBy(F.to_json(F.struct("email", "owner")).alias("key"), "at").agg(
        F.sum("certain").alias("certain"), F.sum("possible").alias("possible")), "email-holders")
    sums = exclusive_running_sum(points, "key", "at", ["certain", "possible"]).select("key", F.col("at").alias("place"), "certain_before", "possible_before")
    mine = probes.withColumn("key", F.to_json(F.struct("email", F.col("customer_id").alias("owner"))))
    every = probes.withColumn("key", F.to_json(F.struct("email", F.lit(None).cast("bigint").alias("owner"))))
    own = mine.join(sums, ["key", "place"]).select(B, "email", "customer_id", F.col("certain_before").alias("own_certain"), F.col("possible_before").alias("own_possible"))
    return every.join(sums, ["key", "place"]).join(own, [B, "email", "customer_id"]).select(
        B, (F.col("certain_before") > F.col("own_certain")).alias("certain"), (F.col("possible_before") > F.col("own_possible")).alias("possible"))


def current_accounts(customers: DataFrame, rows: DataFrame, status: DataFrame) -> DataFrame:
    """Accounts after applying the accepted batches: the latest accepted row per id, else the stored rows."""
    accepted = rows.join(status.where(F.col("status") == ACCEPTED), B, "left_semi")
    last = accepted.groupBy("customer_id").agg(F.max(B).alias(B))
    latest = accepted.join(last, ["customer_id", B], "left_semi").select(*COLS)
    kept = customers.join(last.select("customer_id"), "customer_id", "left_anti").select(*COLS)
    return kept.unionByName(latest)


def decide(spark: SparkSession, updates: DataFrame, customers: DataFrame, work_root: str) -> tuple[DataFrame, DataFrame]:
    """Status per batch and the distinct batch rows, deciding batches in rounds."""
    shared_dir(spark)
    stored = customers.select(*COLS).distinct()
    rows = materialize(updates.select(B, *COLS).distinct())
    batches = rows.select(B).distinct()

    # Only an email that two customers have at some time can make a batch fail, and only their rows matter.
    given = stored.select("customer_id", "email").unionByName(rows.select("customer_id", "email")).where(F.col("email").isNotNull()).distinct()
    contested = given.groupBy("email").agg(F.count(F.lit(1)).alias("_ids")).where(F.col("_ids") > 1).select("email")
    involved = materialize(given.join(contested, "email", "left_semi").select("customer_id").distinct(), "involved")
    first = rows.agg(F.min(B)).first()[0] or 0
    place = (F.col(B) - first + 1).alias("place")
    held = materialize(stored.select("customer_id", "email").distinct().join(involved, "customer_id", "left_semi").select(
        "customer_id", "email", F.lit(0).cast("bigint").alias("place"), F.lit(True).alias("accepted")), "held")
    changes = materialize(rows.join(involved, "customer_id", "left_semi").select(B, "customer_id", "email", place).distinct(), "changes")
    probes = materialize(changes.join(contested, "email", "left_semi"), "probes")

    status = _resume(spark, work_root)
    if status is None:
        failing = _static_failures(rows).withColumn("_bad", F.lit(True))
        status = batches.join(failing, B, "left").select(
            B, F.when(F.col("_bad"), F.lit(REJECTED)).otherwise(F.lit(UNDECIDED)).alias("status")
        )
        status = _save(spark, work_root, status)

    while status.where(F.col("status") == UNDECIDED).limit(1).count() > 0:
        undecided = status.where(F.col("status") == UNDECIDED).select(B)
        live = changes.join(status.where(F.col("status") != REJECTED), B).select(
            "customer_id", "email", "place", (F.col("status") == ACCEPTED).alias("accepted"))
        found = _holders(held.unionByName(live), probes.join(undecided, B, "left_semi")).groupBy(B).agg(
            F.max("certain").alias("certain"), F.max("possible").alias("possible"))
        decided = undecided.join(found, B, "left").select(
            B, F.when(F.col("certain"), REJECTED).when(F.col("possible"), UNDECIDED).otherwise(ACCEPTED).alias("status"))
        status = _save(spark, work_root, status.where(F.col("status") != UNDECIDED).unionByName(decided))
    return status, rows


def verdicts(rows: DataFrame, stored: DataFrame, status: DataFrame) -> DataFrame:
    """``batch_id, accepted, rows, new_customers, changed_customers`` from the final decisions."""
    ids = rows.select(B, "customer_id").distinct()
    first_acc = ids.join(status.where(F.col("status") == ACCEPTED), B, "left_semi").groupBy("customer_id").agg(
        F.min(B).alias("_first_acc")
    )
    known = stored.select("customer_id").distinct().withColumn("_stored", F.lit(True))
    flagged = ids.join(first_acc, "customer_id", "left").join(known, "customer_id", "left").select(
        B, (F.col("_stored").isNotNull() | F.coalesce(F.col("_first_acc") < F.col(B), F.lit(False))).alias("_present")
    )
    per = flagged.groupBy(B).agg(
        F.count_if(~F.col("_present")).alias("new_customers"), F.count_if(F.col("_present")).alias("changed_customers")
    )
    sizes = rows.groupBy(B).agg(F.count(F.lit(1)).alias("rows"))
    return status.join(sizes, B).join(per, B).select(
        B, (F.col("status") == ACCEPTED).alias("accepted"), F.col("rows").cast("bigint"),
        F.col("new_customers").cast("bigint"), F.col("changed_customers").cast("bigint"),
    )


def apply_customer_batches(
    spark: SparkSession, updates: DataFrame, customers: DataFrame, target_root: str, work_root: str
) -> CustomerBatchRun:
    """Decide every batch, then publish the final customers table and the verdicts together."""
    status, rows = decide(spark, updates, customers, work_root)
    stored = customers.select(*COLS)
    result = materialize(verdicts(rows, stored.distinct(), status))
    final = current_accounts(stored, rows, status)
    version = snapshots.commit(spark, target_root, {"customers": final, "batch_verdicts": result})
    return CustomerBatchRun(result, snapshots.read_table(spark, target_root, "customers", version), version)


def _resume(spark: SparkSession, work_root: str) -> DataFrame | None:
    if snapshots.latest_version(spark, work_root) is None:
        return None
    return snapshots.read_table(spark, work_root, "status")


def _save(spark: SparkSession, work_root: str, status: DataFrame) -> DataFrame:
    version = snapshots.commit(spark, work_root, {"status": status.repartition(B)}, carry=False)
    return spark.read.parquet(*snapshots.table_paths(spark, work_root, version, "status"))


def checked_customer_batches_report(spark: SparkSession, root: str) -> DataFrame:
    """Apply the customer update batches of ``root`` in order; return the verdict per batch."""
    run = apply_customer_batches(
        spark, load_table(spark, root, "customer_updates"), load_table(spark, root, "customers"),
        scratch_path(spark, "customers-applied"), scratch_path(spark, "customers-applying"),
    )
    return run.verdicts
