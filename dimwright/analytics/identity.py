"""Account identity resolution: family hierarchies, likely duplicates and virtual number conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from dimwright.functions.contacts import normalize_email, normalize_phone
from dimwright.functions.rows import all_not_null, get_max_per_key
from dimwright.operators.graph import find_roots, find_connected_components
from dimwright.operators.sequences import KeyedSequences, next_non_null, max_before
from dimwright.operators.skew import (
    lookup_join,
    materialize_if_large,
    find_unmatched_rows,
)
from dimwright.sources.scratch import materialize, materializes_result
from dimwright.specs import CHANGED_AT, EFFECTIVE, EXPIRATION, IS_CURRENT


@materializes_result
def resolve_family_roots(accounts: DataFrame) -> DataFrame:
    """Resolve each current account to the root of its family hierarchy and flag cycles.

    A root is an account whose parent is null, itself, or not a current account.
    """
    current_accounts = accounts.where(col(IS_CURRENT) & all_not_null("id"))
    nodes = materialize(
        get_max_per_key(
            current_accounts, ["id"], [EFFECTIVE, CHANGED_AT, "family_account_id"]
        ).select(col("id").alias("node"), col("family_account_id").alias("parent"))
    )
    candidate_edges = nodes.where(col("parent") != col("node"))
    edges = materialize(
        lookup_join(
            candidate_edges,
            nodes.select(col("node").alias("parent")),
            "parent",
            "left_semi",
        )
    )
    roots = nodes.join(edges, "node", "left_anti").selectExpr(
        "node", "node AS root", "0L AS depth"
    )
    descendants = find_roots(edges)
    descendant_counts = materialize_if_large(
        descendants.where(all_not_null("root"))
        .groupBy("root")
        .agg(count("*").alias("followers"))
    )
    all_accounts = lookup_join(descendants, descendant_counts, "root").unionByName(
        roots.join(descendant_counts, "root", "left")
    )
    return all_accounts.select(
        col("node").alias("id"),
        col("root").alias("head_id"),
        col("depth").alias("link_depth"),
        when(all_not_null("root"), coalesce("followers", lit(0)) + 1).alias(
            "family_size"
        ),
        isnull("root").alias("circular"),
    )


@materializes_result
def find_duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Group accounts that have ever shared an email address or phone number, directly or transitively.

    Accounts sharing a contact are linked to the lowest id among them rather than pairwise, so the edge count
    grows linearly with the number of accounts.
    """
    keyed_accounts = accounts.where(all_not_null("id"))
    # Emails contain '@' and phone numbers contain only digits, so they can share a column without collisions.
    contacts = explode(array(normalize_email("email"), normalize_phone("phone_number")))
    account_contacts = materialize_if_large(
        keyed_accounts.select("id", contacts.alias("contact"))
        .where(all_not_null("contact"))
        .distinct()
    )
    shared_contacts = (
        account_contacts.groupBy("contact")
        .agg(F.min("id").alias("other"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    edges = materialize(
        lookup_join(account_contacts, shared_contacts, "contact", "inner").select(
            col("id").alias("node"), "other"
        )
    )

    duplicates = find_connected_components(edges).select(
        col("node").alias("id"), col("smallest").alias("group_id")
    )
    roots = find_unmatched_rows(
        keyed_accounts.select("id").distinct(), duplicates, "id"
    ).withColumn("group_id", col("id"))
    duplicate_counts = materialize_if_large(
        duplicates.groupBy("group_id").agg(count("*").alias("joiners"))
    )
    all_accounts = lookup_join(duplicates, duplicate_counts, "group_id").unionByName(
        roots.join(duplicate_counts, "group_id", "left")
    )
    return all_accounts.select(
        "id", "group_id", (coalesce("joiners", lit(0)) + 1).alias("group_size")
    )


def find_virtual_number_conflicts(accounts: DataFrame) -> DataFrame:
    """For each virtual number and account, find the earliest time another account held the number concurrently.

    To avoid a self-join, each account's intervals are first trimmed so they do not overlap each other. Any remaining
    overlap is a conflict, detected by sorting on start time and comparing with the preceding intervals and the next one.
    """
    start, end = col(EFFECTIVE), col(EXPIRATION)
    is_valid_assignment = (
        all_not_null("id") & (col("virtual_number") != "") & (start < end)
    )
    assignments = accounts.where(is_valid_assignment).select(
        "virtual_number", "id", EFFECTIVE, EXPIRATION
    )
    same_account_max_end = when(col("_own.id") == col("id"), col("_own")[EXPIRATION])
    conflict_at = when(col("_reach") > start, start).when(
        col("_next_start") < end, col("_next_start")
    )
    return (
        KeyedSequences.of(
            assignments, ["virtual_number"], ["id", EFFECTIVE, EXPIRATION]
        )
        .scan(_own=max_before(struct("id", EXPIRATION)))
        .with_columns({EFFECTIVE: greatest(start, same_account_max_end)})
        .where(start < end)
        .reordered([EFFECTIVE])
        .scan(_reach=max_before(end), _next_start=next_non_null(start))
        .rows()
        .where(conflict_at.isNotNull())
        .groupBy("virtual_number", "id")
        .agg(F.min(conflict_at).alias("first_conflict_at"))
    )
