"""Suppliers registered more than once: equal tax ids, or names a few edits apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.sources.storage import stored

#: Names are similar if this many times their edits is at most the longer one's length.
LENGTH_PER_EDIT = 10


def plain_name(name: Column) -> Column:
    """In lower case, without white space at the ends, inner runs of it as one space."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(name, F.lit(""))), r"\s+", " "))


def plain_id(tax_id: Column) -> Column:
    """Only the letters A-Z, as capitals, and digits; null if there are none."""
    return F.nullif(F.upper(F.regexp_replace(tax_id, "[^A-Za-z0-9]", "")), F.lit(""))


def _one_edit(names: DataFrame) -> DataFrame:
    """Candidate pairs (name, other) among names that allow one edit: both leave the same text after one deletion at most."""
    shortened = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    left = names.where(F.length("name") < 2 * LENGTH_PER_EDIT).select(
        "name", F.explode(F.array_distinct(F.concat(F.array("name"), shortened))).alias("left")
    )
    return left.join(left.select(F.col("name").alias("other"), "left"), "left").where("name < other").select("name", "other")


def _more_edits(names: DataFrame) -> DataFrame:
    """Candidate pairs (name, other) where ``other`` is the longer one and allows two edits or more.

    The longer name is cut into one piece more than the edits it allows, so one piece at
    least stands unchanged in the shorter name, moved by no more than the edits before
    and after it.  The places to look up grow with the cube of the length.
    """
    start, end = "(i * size) div (edits + 1)", "((i + 1) * size) div (edits + 1)"
    cut = f"{start} as start", f"{end} - {start} as width"
    first = "greatest(0, start - i, start + n - size - (edits - i))"
    last = "least(n - width, start + i, start + n - size + (edits - i))"
    pieces = (
        names.selectExpr("name as other", "length(name) as size", f"length(name) div {LENGTH_PER_EDIT} as edits")
        .where("edits > 1")
        .selectExpr("*", "explode(sequence(0, edits)) as i")
        .selectExpr("*", *cut)
        .selectExpr("other", "size", "i", "substring(other, int(start + 1), int(width)) as piece")
    )
    looked_up = (
        names.selectExpr("name", "length(name) as n")
        .selectExpr("*", f"explode(sequence(n, int(n + n div {LENGTH_PER_EDIT - 1} + 1))) as size")
        .selectExpr("*", f"size div {LENGTH_PER_EDIT} as edits")
        .where("edits > 1 and size - n <= edits")
        .selectExpr("*", "explode(sequence(0, edits)) as i")
        .selectExpr("*", *cut)
        .where(f"{first} <= {last}")
        .selectExpr("name", "size", "i", "width", f"explode(sequence({first}, {last})) as at")
        .selectExpr("name", "size", "i", "substring(name, int(at + 1), int(width)) as piece")
    )
    return looked_up.join(pieces, ["size", "i", "piece"]).where("name != other").select("name", "other")


def similar_names(names: DataFrame) -> DataFrame:
    """(name, other, edits) for every two different names that are similar, both ways round.

    Only names that share a part too large for their edits to have changed it are
    compared, which loses no pair.
    """
    names = stored(names.select("name").where(F.length("name") >= LENGTH_PER_EDIT - 1).distinct(), "supplier_identities")
    ordered = _one_edit(names).unionByName(_more_edits(names)).select(F.least("name", "other").alias("name"), F.greatest("name", "other").alias("other"))
    edits = F.levenshtein("name", "other")
    near = ordered.distinct().withColumn("edits", edits).where(F.col("edits") * LENGTH_PER_EDIT <= F.greatest(F.length("name"), F.length("other")))
    near = stored(near, "supplier_identities")
    return near.unionByName(near.select(F.col("other").alias("name"), F.col("name").alias("other"), "edits"))


def _lowest(rows: DataFrame, *key: str) -> DataFrame:
    """The smallest and the second smallest supplier id of each key."""
    low = stored(rows.groupBy(*key).agg(F.min("supplier_id").alias("low")), "supplier_identities")
    others = rows.join(low, [*key]).where("supplier_id != low").groupBy(*key).agg(F.min("supplier_id").alias("second"))
    return stored(low.join(others, [*key], "left"), "supplier_identities")


def _twins(rows: DataFrame, near: DataFrame) -> DataFrame:
    """(supplier_id, twins): how many other suppliers have the same company id, personal id or a similar name.

    They are counted, not listed.  Suppliers found in two of these ways are taken off once,
    those found in all three are added again.
    """
    sets = [("company",), ("person",), ("company", "person")]
    sets += [("name",), *(("name", *s) for s in sets)]

    def keyed(df: DataFrame, wanted: list[tuple[str, ...]]) -> DataFrame:
        keys = [
            F.when(
                F.expr(" and ".join(f"{part} is not null" for part in used)),
                F.struct(*((F.col(p) if p in used else F.lit("")).alias(p) for p in ("name", "company", "person")), F.lit(2 * (len(used) % 2) - 1).alias("sign")),
            )
            for used in wanted
        ]
        return df.select("supplier_id", F.inline(F.array_compact(F.array(*keys))))

    rows = rows.withColumn("name", F.nullif("name", F.lit("")))
    counts = keyed(rows, sets).groupBy("name", "company", "person").agg(F.count(F.lit(1)).alias("n"))
    by_name = rows.join(near, "name").select("supplier_id", F.col("other").alias("name"), "company", "person")
    asked = stored(keyed(rows, sets[:3]).unionByName(keyed(by_name, sets[3:])), "supplier_identities")
    return (
        asked.join(stored(counts, "supplier_identities"), ["name", "company", "person"])
        .groupBy("supplier_id")
        .agg((F.sum(F.col("sign") * F.col("n")) - 1).alias("twins"))
        .where("twins > 0")
    )


def supplier_identities(suppliers: DataFrame) -> DataFrame:
    """Suppliers that share a tax id or a similar name with others: how many others, and the closest of them.

    A shared tax id is closer than none, then fewer edits between the names, then the
    smaller id.  A name or tax id that very many suppliers share is counted once for each of
    them; only the different names under one tax id are compared in pairs.
    """
    named = suppliers.select(
        "supplier_id", "supplier_name", plain_name(F.col("supplier_name")).alias("name"),
        plain_id(F.col("company_tax_id")).alias("company"), plain_id(F.col("person_tax_id")).alias("person"),
    )
    rows = stored(named, "supplier_identities")
    same = rows.where("name != ''").select("name", F.col("name").alias("other"), F.lit(0).alias("edits")).distinct()
    near = stored(same.unionByName(similar_names(rows)), "supplier_identities")

    other_id = F.when(F.col("supplier_id") == F.col("low"), F.col("second")).otherwise(F.col("low"))
    by_name = _lowest(rows.select("supplier_id", F.col("name").alias("other")), "other")
    nearest = near.join(by_name, "other").groupBy("name").agg(
        F.min(F.when(F.col("edits") > 0, F.struct("edits", F.col("low").alias("id")))).alias("apart"),
        F.min(F.when(F.col("edits") == 0, F.struct("low", "second"))).alias("equal"),
    )
    equal = F.when(F.col("supplier_id") == F.col("equal.low"), F.col("equal.second")).otherwise(F.col("equal.low"))
    by_names = rows.join(nearest, "name").select(
        "supplier_id", F.lit(False).alias("shares"),
        F.when(equal.isNotNull(), F.struct(F.lit(0).alias("edits"), equal.alias("id"))).otherwise(F.col("apart")).alias("twin"),
    )

    ids = F.expr("stack(2, 'company', company, 'person', person) as (kind, tax_id)")
    taxed = stored(rows.select("supplier_id", "name", ids).where("tax_id is not null"), "supplier_identities")
    under_id = _lowest(taxed, "kind", "tax_id", "name")
    others = under_id.select("kind", "tax_id", F.col("name").alias("other"), F.col("low").alias("id"))
    closest = (
        under_id.where("second is null").join(others, ["kind", "tax_id"]).where("name != other")
        .groupBy("kind", "tax_id", "name")
        .agg(F.min(F.struct(F.levenshtein("name", "other").alias("edits"), "id")).alias("apart"))
    )
    by_ids = taxed.join(under_id.join(closest, ["kind", "tax_id", "name"], "left"), ["kind", "tax_id", "name"]).select(
        "supplier_id", F.lit(True).alias("shares"),
        F.when(F.col("second").isNotNull(), F.struct(F.lit(0).alias("edits"), other_id.alias("id"))).otherwise(F.col("apart")).alias("twin"),
    )
    first = by_names.unionByName(by_ids).where("twin is not null").groupBy("supplier_id").agg(
        F.min(F.struct((~F.col("shares")).alias("apart"), "twin.edits", "twin.id")).alias("first")
    )
    return rows.join(_twins(rows, near), "supplier_id").join(first, "supplier_id").select(
        "supplier_id", "supplier_name", "twins", F.col("first.id").alias("closest_supplier_id"),
        (~F.col("first.apart")).alias("shares_tax_id"), F.col("first.edits").alias("name_edits"),
    )
