"""Change capture between table states, net changes and change application.

A change row carries ``action`` ('INSERT' or 'DELETE'), ``is_update`` and the
row's columns. An update is a flagged pair: the old image as a DELETE and the
new image as an INSERT, both with ``is_update`` true. Rows are recognised by
their keys, since Parquet files have no row identity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stardeck.operators.merge import WhenMatched, WhenNotMatched, merge

INSERT = "INSERT"
DELETE = "DELETE"
CHANGE_COLUMNS = ("action", "is_update")


def _image(prefix: str, cols: Sequence[str], action: str, is_update: bool | Column) -> Column:
    return F.struct(
        F.lit(action).alias("action"),
        (is_update if isinstance(is_update, Column) else F.lit(is_update)).alias("is_update"),
        *[F.col(f"{prefix}.{c}").alias(c) for c in cols],
    )


def capture(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Net changes from ``old`` to ``new`` (one row per key on each side).

    One full outer join on the keys; each joined pair yields zero, one or two
    change rows. Values compare NULL-safely, so NULL equals NULL.
    """
    cols = list(old.columns)
    o = old.withColumn("__o", F.lit(True)).alias("o")
    n = new.select(*cols).withColumn("__n", F.lit(True)).alias("n")
    cond = None
    for k in keys:
        c = F.col(f"o.{k}") == F.col(f"n.{k}")
        cond = c if cond is None else cond & c
    joined = o.join(n, cond, "full")
    in_o = F.col("o.__o").isNotNull()
    in_n = F.col("n.__n").isNotNull()
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    rows = (
        F.when(in_o & in_n & ~same, F.array(_image("o", cols, DELETE, True), _image("n", cols, INSERT, True)))
        .when(in_o & ~in_n, F.array(_image("o", cols, DELETE, False)))
        .when(~in_o & in_n, F.array(_image("n", cols, INSERT, False)))
    )
    return joined.select(F.explode(rows).alias("c")).select("c.*")


def capture_without_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes between two states of a table without a key, as a multiset.

    Rows only in ``new`` (counting repeats) are inserts and rows only in
    ``old`` are deletes; with no key an update cannot be recognised, so it
    shows as a delete and an insert without the update flag.
    """
    cols = list(old.columns)
    new = new.select(*cols)
    inserts = new.exceptAll(old).select(F.lit(INSERT).alias("action"), F.lit(False).alias("is_update"), *cols)
    deletes = old.exceptAll(new).select(F.lit(DELETE).alias("action"), F.lit(False).alias("is_update"), *cols)
    return deletes.unionByName(inserts)


def net_changes(changes: DataFrame, keys: Sequence[str], version: str = "_version") -> DataFrame:
    """Collapse ordered change batches into their net effect.

    Per key, the first change (by version, DELETE before INSERT) shows the
    state before all batches and the last change the state after them; the
    net change compares the two. A key inserted and later deleted, or changed
    back to its first values, vanishes. One aggregation with partial steps.
    """
    cols = [c for c in changes.columns if c not in (*CHANGE_COLUMNS, version)]
    order = F.col(version) * 2 + F.when(F.col("action") == INSERT, 1).otherwise(0)
    image = F.struct(*[F.col(c) for c in cols])
    per_key = changes.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(
        F.min_by(F.struct(F.col("action"), image.alias("img")), order).alias("first"),
        F.max_by(F.struct(F.col("action"), image.alias("img")), order).alias("last"),
    )
    existed = F.col("first.action") == DELETE
    exists = F.col("last.action") == INSERT
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"first.img.{c}").eqNullSafe(F.col(f"last.img.{c}"))

    def img(which: str, action: str, upd: bool) -> Column:
        return F.struct(
            F.lit(action).alias("action"),
            F.lit(upd).alias("is_update"),
            *[F.col(f"{which}.img.{c}").alias(c) for c in cols],
        )

    rows = (
        F.when(existed & exists & ~same, F.array(img("first", DELETE, True), img("last", INSERT, True)))
        .when(existed & ~exists, F.array(img("first", DELETE, False)))
        .when(~existed & exists, F.array(img("last", INSERT, False)))
    )
    return per_key.select(F.explode(rows).alias("c")).select("c.*")


def apply_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target after applying one batch of changes.

    The old image of each update is dropped first, so only the new image acts:
    it overwrites the key's row or is inserted. A plain DELETE removes the
    key's row; a plain INSERT is inserted only when the key is absent.
    Applying the same batch twice gives the same target.
    """
    cols = list(target.columns)
    acting = changes.where(~((F.col("action") == DELETE) & F.col("is_update")))
    values = {c: F.col(f"s.{c}") for c in cols}
    is_insert = F.col("s.action") == INSERT
    return merge(
        target,
        acting.select(*cols, *CHANGE_COLUMNS),
        keys,
        matched=[
            WhenMatched(update=None, condition=F.col("s.action") == DELETE),
            WhenMatched(
                update={c: v for c, v in values.items() if c not in keys},
                condition=is_insert & F.col("s.is_update"),
            ),
        ],
        not_matched=[WhenNotMatched(insert=values, condition=is_insert)],
    )


def fold_changes(changes: DataFrame, keys: Sequence[str], version: str = "_version") -> DataFrame:
    """One change per key that does to any table what all versions do one after the other.

    An update sets the key's row and a delete removes it, whatever came before. A
    plain insert counts only where the row is absent: after a delete it sets
    the row, and a run of inserts with nothing before it stays an insert of the
    first one. A key's list is as long as the number of versions at most.
    """
    cols = [c for c in changes.columns if c not in (*CHANGE_COLUMNS, version)]
    acting = changes.where(~((F.col("action") == DELETE) & F.col("is_update")))
    act = F.struct(version, *CHANGE_COLUMNS, F.struct(*cols).alias("image"))
    per_key = acting.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(F.array_sort(F.collect_set(act)).alias("acts"))

    def then(done: Column, act: Column) -> Column:
        revived = F.struct(act[version].alias(version), F.lit(INSERT).alias("action"), F.lit(True).alias("is_update"), act["image"].alias("image"))
        decisive = act["is_update"] | (act["action"] == DELETE)
        return F.when(decisive, act).when(done["action"] == DELETE, revived).otherwise(done)

    rest = F.slice("acts", 2, F.size("acts"))
    folded = per_key.select(F.aggregate(rest, F.get("acts", F.lit(0)), then).alias("c"))
    return folded.select("c.action", "c.is_update", "c.image.*")


def backlog(changes: DataFrame, version: str = "_version") -> DataFrame:
    """Per version: plain inserts, plain deletes, update pairs and all change rows."""
    return changes.groupBy(F.col(version).alias("version")).agg(
        F.count(F.when((F.col("action") == INSERT) & ~F.col("is_update"), 1)).alias("inserts"),
        F.count(F.when((F.col("action") == DELETE) & ~F.col("is_update"), 1)).alias("deletes"),
        F.count(F.when((F.col("action") == INSERT) & F.col("is_update"), 1)).alias("updates"),
        F.count(F.lit(1)).alias("total"),
    )
