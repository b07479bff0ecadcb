"""Silver tables that can be joined on foreign keys stored in the RFP table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from bidlake.errors import ReferentialIntegrityError
from bidlake.functions.keys import surrogate_key
from bidlake.operators.batches import union_by_name
from bidlake.plans.silver import publish_year, read_tables
from bidlake.plans.tables import (
    BILLED_ENTITIES,
    CONTACTS,
    RFP,
    SERVICES,
    UNIQUE_ID_COL,
    SilverTable,
)
from bidlake.schema import APPLICATION_COL
from bidlake.storage.lake import Lake

# Maps each foreign key column to the table whose unique_id it references.
FOREIGN_KEYS = {
    "entity_id": BILLED_ENTITIES,
    "contact_id": CONTACTS,
    "service_id": SERVICES,
}


def _with_foreign_keys(kept: DataFrame) -> DataFrame:
    key_exprs = {
        fk_col: surrogate_key(table.name, col(APPLICATION_COL))
        for fk_col, table in FOREIGN_KEYS.items()
    }
    return RFP.derive(kept).withColumns(key_exprs)


LINKED_RFP = SilverTable(RFP.name, (*RFP.columns, *FOREIGN_KEYS), _with_foreign_keys)
LINKED_TABLES = (LINKED_RFP, *FOREIGN_KEYS.values())


def get_linked_lake(lake: Lake) -> Lake:
    """Return the lake for the linked tables, which is separate because the standard tables have fixed schemas."""
    return Lake(lake.spark, (lake.root / "linked").path)


def publish_linked(lake: Lake, df: DataFrame, year: str) -> DataFrame:
    """Publish the four tables with their keys, check referential integrity, and return the joined tables."""
    publish_year(get_linked_lake(lake), df, year, LINKED_TABLES)
    tables = read_tables(get_linked_lake(lake), year, LINKED_TABLES)
    check_referential_integrity(tables)
    referenced_dfs = {
        fk_col: tables[table.name].withColumnRenamed(UNIQUE_ID_COL, fk_col)
        for fk_col, table in FOREIGN_KEYS.items()
    }
    return reduce(
        lambda acc, fk_col: acc.join(referenced_dfs[fk_col], fk_col),
        FOREIGN_KEYS,
        tables[LINKED_RFP.name],
    )


def check_referential_integrity(tables: dict[str, DataFrame]) -> None:
    """Raise ``ReferentialIntegrityError`` unless every key is non-null, referenced once and matches exactly one row."""
    foreign_keys_df = (
        tables[LINKED_RFP.name]
        .select(*FOREIGN_KEYS)
        .unpivot([], list(FOREIGN_KEYS), "link", "key")
    )
    primary_key_dfs = [
        tables[table.name].select(
            lit(fk_col).alias("link"),
            col(UNIQUE_ID_COL).alias("key"),
            lit(1).alias("found"),
        )
        for fk_col, table in FOREIGN_KEYS.items()
    ]
    violation = (
        union_by_name([foreign_keys_df, *primary_key_dfs])
        .groupBy("link", "key")
        .agg(
            count_if(col("found").isNull()).alias("uses"), count("found").alias("rows")
        )
        .filter("uses != 1 OR rows != 1 OR key IS NULL")
        .first()
    )
    if violation:
        raise ReferentialIntegrityError(
            "{link} {key} is used {uses} times and finds {rows} rows.".format(
                **violation.asDict()
            )
        )
