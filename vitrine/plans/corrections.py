"""Correcting the stored sales fact after changes at the source.

Receipts and lines are edited and deleted at the source, not always with a
new ``updated_at``.  Beside the fact lies a digest of every source row that
it was built from.  Comparing them with digests of today's extract finds
the rows that were added, edited or deleted; only the sale lines that these
concern are computed again, and only their buckets of the fact are
rewritten.

The fact changes before the digests.  After a stop in between, the next run
looks at the same lines again and finds their fact rows already right.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.rows import distinct_by_key
from vitrine.plans.facts import FACT_STORE_SALES_COLUMNS, build_fact_store_sales
from vitrine.sources.merged import MergedTable

# Columns of the extracts that reach the fact.
LINE_COLUMNS = ["receipt_id", "product_id", "quantity", "unit_price", "unit_cost"]
RECEIPT_COLUMNS = ["store_id", "customer_id", "created_at", "payment_method"]

FACT = ("sale_line_id bigint, product_id bigint, store_id bigint, customer_id bigint, sale_date_key int, quantity int, "
        "net_amount decimal(12,2), vat_amount decimal(12,2), gross_amount decimal(12,2), cost_amount decimal(12,2), "
        "gross_margin decimal(12,2), payment_method string")

ROWS_PER_BUCKET = 1_000_000


def row_digest(columns: list[str]) -> Column:
    """A hash of the columns, in which a NULL counts at its place."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def differs(left: list[Column], right: list[Column]) -> Column:
    return ~F.struct(*left).eqNullSafe(F.struct(*right))


class StoredSales:
    """The sales fact under ``root``, with the digests of its source rows."""

    def __init__(self, root: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.root = root.rstrip("/")
        table = lambda name, schema, key: MergedTable(f"{self.root}/{name}", schema, [key], F.floor(F.col(key) / rows_per_bucket))
        self.fact = table("fact_store_sales", FACT, "sale_line_id")
        self.lines = table("line_digests", "id bigint, digest bigint", "id")
        self.receipts = table("receipt_digests", "id bigint, digest bigint", "id")

    def _kept(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written once for its several uses."""
        path = f"{self.root}/runs/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def _changed(self, extract: DataFrame, columns: list[str], known: MergedTable, name: str) -> DataFrame:
        """Ids of source rows whose digest is new or gone, with today's digest."""
        today = distinct_by_key(extract.select("id", row_digest(columns).alias("digest")), ["id"])
        before = known.read(extract.sparkSession).withColumnRenamed("digest", "before")
        changed = today.join(before, "id", "full").where(~F.col("digest").eqNullSafe(F.col("before")))
        return self._kept(changed.select("id", "digest"), name)

    def correct(self, receipt_lines: DataFrame, receipts: DataFrame) -> DataFrame:
        """Turn the stored fact into that of the given extracts.

        Returns the sale lines whose fact row is ``added``, ``removed`` or
        ``changed``, with the new values (NULL if removed).  The first run
        adds every line; a second one on the same extracts changes nothing.
        """
        lines = self._changed(receipt_lines, LINE_COLUMNS, self.lines, "lines")
        headers = self._changed(receipts, RECEIPT_COLUMNS, self.receipts, "receipts")
        moved = receipt_lines.join(headers.select(F.col("id").alias("receipt_id")), "receipt_id", "left_semi")
        concerned = self._kept(lines.select("id").union(moved.select("id")).distinct(), "concerned")

        new = build_fact_store_sales(receipt_lines.join(concerned, "id", "left_semi"), receipts)
        old = self.fact.read_keys(concerned.select(F.col("id").alias("sale_line_id")))
        values = FACT_STORE_SALES_COLUMNS[1:]
        both = (new.withColumn("now", F.lit(True)).alias("new")
                .join(old.withColumn("stood", F.lit(True)).alias("old"), "sale_line_id", "full"))
        column = lambda side: [F.col(f"{side}.{c}") for c in values]
        change = (F.when(F.col("stood").isNull(), "added").when(F.col("now").isNull(), "removed")
                  .when(differs(column("new"), column("old")), "changed"))
        changes = self._kept(both.select("sale_line_id", change.alias("change"), *column("new")).where("change is not null"), "changes")

        gone = changes.where("change = 'removed'")
        self.fact.merge(changes.where("change != 'removed'"), removed=gone, stored=True)
        for table, found in ((self.lines, lines), (self.receipts, headers)):
            table.merge(found.where("digest is not null"), removed=found.where("digest is null"), stored=True)
        return changes
