"""Fuzzy matching of product names at edit distance 1."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorhouse.functions.columns import value_at_max, zero_if_null, all_not_null
from sensorhouse.model import FEED
from sensorhouse.operators.components import connected_components
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.operators.numbering import add_row_numbers
from sensorhouse.sources.staging import stage
from sensorhouse.sources.tables import read_table


def find_typo_edges(names_df: DataFrame) -> DataFrame:
    """Return enough ``id`` edges (a, b) to connect all distinct ``name`` values at edit distance 1.

    Two names are one edit apart if and only if they match the same pattern: a prefix, at most one
    character, and a suffix. Names sharing a pattern are linked to its lowest ID rather than pairwise;
    a pattern matches at most one name per character. Patterns are hashed, so each candidate edge is
    verified with the Levenshtein distance to rule out collisions.
    """
    min_id = F.min("id").over(Window.partitionBy("head", "tail"))
    candidates_df = stage(
        _hash_edit_patterns(names_df)
        .select(F.col("id").alias("a"), min_id.alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )
    name_pairs_df = candidates_df
    for endpoint in ("a", "b"):
        name_pairs_df = skew_aware_join(
            name_pairs_df,
            names_df.select("id", "name").toDF(endpoint, f"{endpoint}_name"),
            endpoint,
            keys_from=candidates_df,
        )
    return name_pairs_df.filter(F.levenshtein("a_name", "b_name", 1) == 1).select(
        "a", "b"
    )


def _hash_edit_patterns(names_df: DataFrame) -> DataFrame:
    """Hash the prefix (``head``) and suffix (``tail``) around each character and insertion point of a name.

    Each hash is the XOR of the character hashes, salted by their distance from the start or end
    of the name. Running XORs compute all of them in time linear in the name's length.
    """
    # A trailing null represents the insertion point after the last character.
    padded_characters = F.array_append(F.split("name", ""), F.lit(None).cast("string"))
    characters = F.posexplode(padded_characters).alias("place", "character")
    is_character = all_not_null("character")
    character_hashes_df = names_df.select(
        "id", F.length("name").alias("length"), characters
    ).select(
        "id",
        "place",
        F.when(is_character, F.xxhash64("place", "character"))
        .otherwise(0)
        .alias("in_head"),
        F.when(is_character, F.xxhash64(F.col("length") - F.col("place"), "character"))
        .otherwise(0)
        .alias("in_tail"),
    )
    name_window = Window.partitionBy("id").orderBy("place")
    prefix_window = name_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    suffix_hash = (
        F.bit_xor("in_tail")
        .over(full_window)
        .bitwiseXOR(zero_if_null(F.bit_xor("in_tail").over(prefix_window)))
    )
    patterns_df = character_hashes_df.select(
        "id",
        "in_tail",
        zero_if_null(F.bit_xor("in_head").over(prefix_window)).alias("head"),
        suffix_hash.alias("rest"),
    )
    suffix_variants = F.array(F.col("rest"), F.col("rest").bitwiseXOR(F.col("in_tail")))
    return patterns_df.select("id", "head", F.explode(suffix_variants).alias("tail"))


def misspelled_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product names connected by single-character edits, using the most frequent as the canonical name.

    Names with no match at edit distance 1 are excluded.
    """
    feed_df = read_table(spark, data_dir, FEED).filter(all_not_null("product_name"))
    name_counts_df = feed_df.groupBy(F.col("product_name").alias("name")).agg(
        F.count("*").alias("n_rows")
    )
    names_df = add_row_numbers(name_counts_df, "id").rows
    members_df = stage(
        names_df.join(
            connected_components(find_typo_edges(names_df)),
            F.col("id") == F.col("node"),
        )
    )
    groups_df = members_df.groupBy("component").agg(
        value_at_max("n_rows", "name").alias("main_name"),
        F.count("*").alias("group_size"),
    )
    return skew_aware_join(members_df, groups_df, "component").select(
        F.col("name").alias("product_name"), "n_rows", "main_name", "group_size"
    )
