"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import cut_lineage
from .near_duplicates import near_duplicates

BROADCAST_LINES = 1_000_000


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _page_groups(pages: DataFrame) -> DataFrame:
    """Every page that has lines, with their keys and the group of near
    duplicates it belongs to: ``source, group, keys``."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    text_hash = F.xxhash64("text")
    if "doc_id" in pages.columns:
        doc_id, docs = F.col("doc_id").cast("long"), pages.select("doc_id", "text")
    else:
        doc_id, docs = text_hash, pages.groupBy(text_hash.alias("doc_id")).agg(F.any_value("text").alias("text"))
    copies = near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("copy"), "component_id").distinct()
    return (pages.select("source", doc_id.alias("page"), text_hash.alias("text_hash"),
                         F.array_distinct(F.transform(lines, _line_key)).alias("keys"))
            .where(F.size("keys") > 0).join(copies, F.col("page") == F.col("copy"), "left")
            .select("source", F.coalesce("component_id", "page", "text_hash").alias("group"), "keys"))


def boilerplate_lines(pages: DataFrame, ratio: float = 0.01, least_pages: int = 5) -> DataFrame:
    """Per site, the keys of lines on at least ``ratio`` of its pages and on at
    least ``least_pages``: ``source, keys``. The ratio is low because menus and
    footers often belong to one section of a site, and a site may have dozens of
    sections; a line written for one page doesn't come back on every hundredth.

    Near duplicates count as one page, so an article stored many times, with or
    without small changes, doesn't make its own lines boilerplate. This also holds
    for pages that are near duplicates only because a template makes up nearly
    all of their text: it stays if fewer than ``least_pages`` other pages have it.
    Pages without a ``doc_id`` count as one page only where their texts are equal,
    unless the whole column is missing. A site has at most its mean number of
    lines per group of near duplicates divided by ``ratio`` such lines."""
    grouped = cut_lineage(_page_groups(pages).select("source", "group", F.explode("keys").alias("key")).distinct())
    totals = grouped.select("source", "group").distinct().groupBy("source").agg(F.count("*").alias("pages"))
    counts = grouped.groupBy("source", "key").agg(F.count("*").alias("n"))
    return (counts.where(F.col("n") >= least_pages)
            .join(totals.withColumnRenamed("source", "site"), F.col("source").eqNullSafe(F.col("site")))
            .where(F.col("n") >= ratio * F.col("pages"))
            .groupBy("source").agg(F.collect_set("key").alias("keys")))


def drop_boilerplate_lines(pages: DataFrame, ratio: float = 0.01, least_pages: int = 5) -> DataFrame:
    """``pages`` (``text``, ``source``, mostly ``doc_id``, any other columns) without
    their sites' boilerplate lines, and with ``lines_dropped``. Rows stay, even if no line is
    left. Lines are compared without the blanks around them; blank lines stay. A
    null text stays null. Pages without a source count as one site."""
    found = cut_lineage(boilerplate_lines(pages, ratio, least_pages))
    small = (found.agg(F.sum(F.size("keys"))).first()[0] or 0) <= BROADCAST_LINES
    lines, keys = F.split("page.text", "\n"), F.col("site.keys")
    kept = F.filter(lines, lambda line: ~F.array_contains(keys, _line_key(line)) | (F.trim(line) == ""))
    site = (F.broadcast(found) if small else found).alias("site")
    joined = pages.alias("page").join(site, F.col("page.source").eqNullSafe(F.col("site.source")), "left")
    cleaned = F.when(keys.isNull(), F.col("page.text")).otherwise(F.array_join(kept, "\n"))
    others = [F.col(f"page.`{c}`") if c != "text" else cleaned.alias("text") for c in pages.columns if c != "lines_dropped"]
    dropped = F.when(keys.isNull() | F.col("page.text").isNull(), 0).otherwise(F.size(lines) - F.size(kept))
    return joined.select(*others, dropped.cast("long").alias("lines_dropped"))
