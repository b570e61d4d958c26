"""Look up stored records by a set of keys."""

from pyspark.sql import DataFrame

from walletlake.functions.filters import filled


def lookup(stored_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the stored records whose key occurs in `keys_df`, once per distinct row of `keys_df`.

    Other columns of `keys_df`, such as the request date, are preserved. The keys stay in a DataFrame, so there
    is no restriction on their number or the characters they contain. They are deduplicated before the shuffle.
    """
    return keys_df.filter(filled(key)).distinct().join(stored_df, key)
