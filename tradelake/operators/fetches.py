"""Which landed responses count: usable pages, complete fetches, current items.

The API is polled many times for the same district and month (a *cell*);
each poll is a *fetch* of one or more pages. Later fetches carry late-reported
sales and cancellations, so the trade table is built from the newest
*complete* fetch of every cell.

Plan shape. Only small metadata is shuffled to decide which fetch is
current: the bodies are parsed once for their envelope (a map-side step),
then aggregated per fetch and per cell with partial aggregation. The bodies
are read a second time and joined on ``response_id`` to the chosen pages, so
only current pages are parsed into items, and only bodies that landed more than
once are shuffled. The chosen-page list is counted
first and broadcast when it is under a fixed row bound, so the bodies are
filtered where they are read; beyond the bound the join is a shuffle join on a
key that is unique on the chosen side, so a district that dominates the data
does not skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.plans.workspace import materialized
from tradelake.sources.responses import cell_code, item_elements, item_records, item_texts, with_envelope

META_COLUMNS = ["response_id", "fetch_id", "request_code", "code", "deal_month", "page", "num_rows",
                "fetched_at", "landed_at", "status", "usable", "reason", "result_code", "total_count"]


def response_meta(responses: DataFrame) -> DataFrame:
    """One row per distinct ``response_id`` with its envelope verdict, no body.

    ``code`` is the request code with surrounding white space removed; the
    cell of a response is ``(code, deal_month)``. Landed copies of a response
    are identical, so any copy may stand for it.
    """
    return (with_envelope(responses)
            .withColumn("code", cell_code(F.col("request_code")))
            .select(*META_COLUMNS)
            .dropDuplicates(["response_id"]))


def fetch_status(meta: DataFrame) -> DataFrame:
    """One row per fetch: its cell, latest fetch time and completeness.

    A fetch's total is the ``totalCount`` its usable pages agree on; it needs
    ``max(1, ceil(total / num_rows))`` pages and is complete when each of
    pages 1 to that number has a usable response.
    """
    usable = F.col("usable")
    agg = meta.groupBy("code", "deal_month", "fetch_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.count_if(usable).alias("_n_usable"),
        F.count_if(usable & F.col("total_count").isNull()).alias("_n_no_total"),
        F.min(F.when(usable, F.col("total_count"))).alias("_t_min"),
        F.max(F.when(usable, F.col("total_count"))).alias("_t_max"),
        F.max(F.when(usable, F.col("num_rows"))).alias("_num_rows"),
        F.collect_set(F.when(usable, F.col("page"))).alias("_pages"),
    )
    total = F.when((F.col("_n_usable") > 0) & (F.col("_n_no_total") == 0)
                   & (F.col("_t_min") == F.col("_t_max")), F.col("_t_min"))
    needed = F.greatest(F.lit(1), F.ceil(F.try_divide(total.cast("double"), F.col("_num_rows")))).cast("int")
    present = F.size(F.filter(F.col("_pages"), lambda p: (p >= 1) & (p <= F.col("pages"))))
    return (agg.withColumn("total_count", total)
               .withColumn("pages", F.when(F.col("total_count").isNotNull() & (F.col("_num_rows") > 0), needed))
               .withColumn("complete", F.coalesce(F.col("pages").isNotNull() & (present == F.col("pages")),
                                                  F.lit(False)))
               .drop("_n_usable", "_n_no_total", "_t_min", "_t_max", "_num_rows", "_pages"))


def _latest(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def current_fetches(meta: DataFrame, fetches: DataFrame | None = None) -> DataFrame:
    """The complete fetch with the latest fetch time per cell (ties: larger id).

    Columns: request_code (trimmed), deal_month, fetch_id, fetched_at, pages,
    total_count.
    """
    fetches = fetch_status(meta) if fetches is None else fetches
    best = (fetches.where("complete")
            .groupBy("code", "deal_month")
            .agg(F.max_by(F.struct("fetch_id", "fetched_at", "pages", "total_count"),
                          _latest("fetched_at", "fetch_id")).alias("b")))
    return best.select(F.col("code").alias("request_code"), "deal_month", "b.fetch_id", "b.fetched_at",
                       "b.pages", "b.total_count")


def fetch_ranks(meta: DataFrame) -> DataFrame:
    """One row per fetch and cell it names: is it ``outranked`` by the cell's current fetch?

    An outranked fetch is used by no current result, complete or not, unless a response
    with a later fetch time joins it.
    """
    fetches = fetch_status(meta)
    current = current_fetches(meta, fetches).select(F.col("request_code").alias("code"), "deal_month",
                                                    _latest("fetched_at", "fetch_id").alias("top"))
    below = F.coalesce(_latest("fetched_at", "fetch_id") < F.col("top"), F.lit(False))
    return fetches.join(current, ["code", "deal_month"], "left").select("code", "deal_month", "fetch_id",
                                                                        below.alias("outranked"))


def superseded_fetches(meta: DataFrame) -> DataFrame:
    """Ids of the fetches that are outranked in every cell they name."""
    return (fetch_ranks(meta).groupBy("fetch_id").agg(F.bool_and("outranked").alias("superseded"))
            .where("superseded").select("fetch_id"))


def page_responses(meta: DataFrame) -> DataFrame:
    """For each usable page of a fetch, the response that stands for it.

    A retried page may have several usable responses: the latest fetched_at
    wins, then the larger response_id.
    """
    return (meta.where("usable")
            .groupBy("fetch_id", "page")
            .agg(F.max_by("response_id", _latest("fetched_at", "response_id")).alias("response_id")))


def fetch_pages(meta: DataFrame, fetches: DataFrame) -> DataFrame:
    """The responses making up the given fetches, pages 1 to ``pages`` each.

    ``fetches`` needs ``request_code`` (trimmed), ``deal_month``,
    ``fetch_id`` and ``pages``; the result adds ``page`` and ``response_id``.
    """
    return (fetches.join(page_responses(meta), "fetch_id")
            .where(F.col("page").between(F.lit(1), F.col("pages"))))


# Largest chosen-page list broadcast to the body scan: 2 million rows of a
# few small columns stay well under a hundred megabytes per executor.
BROADCAST_MAX_ROWS = 2_000_000


def join_bounded(big: DataFrame, small: DataFrame, on: list[str] | str, how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A join that broadcasts ``small`` only after counting it.

    ``small`` is written to shared storage and counted; up to ``max_rows`` rows it is
    broadcast, so ``big`` is filtered where it is read and never shuffled.
    Beyond that the join is a regular shuffle join.
    """
    return _join_written(big, materialized(small, "joined-rows"), on, how, max_rows)


def _join_written(big: DataFrame, small: DataFrame, on: list[str] | str, how: str = "inner",
                  max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def without_copies(landed: DataFrame) -> DataFrame:
    """Responses read from files, one of each ``response_id``.

    Few responses land twice. Their ids are found from the id column alone, and of each
    the first copy by file and row stays, so no body is shuffled.
    """
    placed = landed.withColumn("_at", F.struct("_metadata.file_path", "_metadata.row_index"))
    ids = placed.select("response_id", "_at")
    repeated = ids.groupBy("response_id").agg(F.count("*").alias("n")).where("n > 1").select("response_id")
    first = join_bounded(ids, repeated, "response_id").groupBy("response_id").agg(F.min("_at").alias("_first"))
    return (join_bounded(placed, first, "response_id", "left").where("_first is null or _at = _first")
            .select(*landed.columns))


def bodies_of_pages(responses: DataFrame, pages: DataFrame, keep: list[str]) -> DataFrame:
    """The bodies of the responses listed in ``pages``, one of each ``response_id``.

    Which responses landed more than once is told from the ids alone. Only their bodies
    are shuffled to drop the copies; all others stay where they are read.
    """
    landed = responses.groupBy("response_id").agg((F.count("*") > 1).alias("_again"))
    chosen = materialized(pages.select("response_id", *keep).dropDuplicates(["response_id"])
                          .join(landed, "response_id"), "chosen-pages")
    bodies = responses.select("response_id", "body")
    once = _join_written(bodies, chosen.where("not _again").drop("_again"), "response_id")
    again = _join_written(bodies, chosen.where("_again").drop("_again"), "response_id")
    return once.unionByName(again.dropDuplicates(["response_id"]))


def items_of_pages(responses: DataFrame, pages: DataFrame, *, keep: list[str],
                   with_xml: bool = False, extra_tags=None, tags: bool = True) -> DataFrame:
    """Parse the items of the responses listed in ``pages`` (by response_id).

    The chosen pages are joined to the bodies with a size-checked broadcast,
    so only the chosen bodies move. Landed copies of a response collapse to
    one before parsing. ``keep`` names columns of ``pages`` carried onto the
    items.
    """
    bodies = bodies_of_pages(responses, pages, keep)
    if not tags:
        return item_texts(bodies, keep=["response_id", *keep])
    return item_records(bodies, keep=["response_id", *keep], with_xml=with_xml, extra_tags=extra_tags)


def current_items(responses: DataFrame, *, meta: DataFrame | None = None, with_xml: bool = False,
                  extra_tags=None, tags: bool = True) -> DataFrame:
    """Items of every cell's current fetch, with the cell and page they came from.

    Columns: response_id, request_code (trimmed), deal_month, fetch_id, page,
    item_no and the raw tag texts (plus ``item_xml`` when asked).
    """
    meta = response_meta(responses) if meta is None else meta
    pages = fetch_pages(meta, current_fetches(meta))
    return items_of_pages(responses, pages, keep=["request_code", "deal_month", "fetch_id", "page"],
                          with_xml=with_xml, extra_tags=extra_tags, tags=tags)


def usable_items(responses: DataFrame) -> DataFrame:
    """Items of every usable response, current or not, with the raw tag texts.
    A response that is listed twice gives its items twice (see ``without_copies``)."""
    return item_records(with_envelope(responses).where("usable").select("response_id", "body"))


def failed_responses(meta: DataFrame) -> DataFrame:
    """Responses that yield no usable data, with the reason, for a retry."""
    return meta.where(~F.col("usable")).select(
        "response_id", "fetch_id", F.col("code").alias("request_code"), "deal_month", "page", "status",
        "reason", F.when(F.col("reason") == "api_error", F.col("result_code")).alias("result_code"),
        "fetched_at")


def split_by_status(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into those with HTTP status 200 and the rest."""
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    return responses.where(ok), responses.where(~ok)


def fetch_attempts(meta: DataFrame) -> DataFrame:
    """Number of distinct fetches landed per cell, complete or not."""
    return (meta.groupBy(F.col("code").alias("request_code"), "deal_month")
            .agg(F.countDistinct("fetch_id").alias("attempts")))


def fetch_changes(responses: DataFrame, *, meta: DataFrame | None = None) -> DataFrame:
    """Items that appear or disappear between consecutive complete fetches.

    Each complete fetch of a cell holds a multiset of item texts. Consecutive
    fetches (by fetch time, then id) are compared without a join: every item
    counts once for the later side of the pair ending at its fetch (+) and once
    for the earlier side of the next pair (-), and the signs are summed per pair
    and text. A non-zero sum is a change. A cell's first complete fetch starts no
    pair. Texts are compared by their SHA-256, so that tasks hold hashes only; the
    texts of the changes are then read from a response that lists them.
    """
    meta = response_meta(responses) if meta is None else meta
    complete = (fetch_status(meta).where("complete")
                .select(F.col("code").alias("request_code"), "deal_month", "fetch_id", "fetched_at", "pages"))
    from pyspark.sql import Window
    order = Window.partitionBy("request_code", "deal_month").orderBy("fetched_at", "fetch_id")
    ranked = (complete.withColumn("next_fetch_id", F.lead("fetch_id").over(order))
              .withColumn("prev_fetch_id", F.lag("fetch_id").over(order)))
    items = items_of_pages(responses, fetch_pages(meta, ranked), tags=False,
                           keep=["request_code", "deal_month", "fetch_id", "prev_fetch_id", "next_fetch_id"])
    text_hash = F.unhex(F.sha2("item_xml", 256)).alias("item_hash")
    # Both signed rows come from one pass, so the bodies are split only once.
    side = lambda earlier, later, delta: F.struct(F.col(earlier).alias("prev_fetch_id"), F.col(later).alias("fetch_id"),
                                                  F.lit(delta).alias("delta"))
    signed = items.select("request_code", "deal_month", "response_id", text_hash, F.explode(F.array(
        side("prev_fetch_id", "fetch_id", 1), side("fetch_id", "next_fetch_id", -1))).alias("side")).select(
        "request_code", "deal_month", "side.*", "response_id", "item_hash")
    diff = materialized(signed.where("prev_fetch_id is not null and fetch_id is not null")
                        .groupBy("request_code", "deal_month", "prev_fetch_id", "fetch_id", "item_hash")
                        .agg(F.sum("delta").alias("delta"), F.min("response_id").alias("response_id"))
                        .where(F.col("delta") != 0), "changes")
    wanted = diff.groupBy("response_id").agg(F.collect_set("item_hash").alias("wanted"))
    texts = (join_bounded(responses.select("response_id", "body"), wanted, "response_id")
             .select("response_id", "wanted", F.explode(item_elements(F.col("body"))).alias("item_xml"))
             .select("response_id", "wanted", "item_xml", text_hash)
             .where(F.array_contains("wanted", F.col("item_hash"))).drop("wanted")
             .dropDuplicates(["response_id", "item_hash"]))
    return diff.join(texts, ["response_id", "item_hash"]).select(
        "request_code", "deal_month", "prev_fetch_id", "fetch_id",
        F.when(F.col("delta") > 0, "added").otherwise("removed").alias("change"),
        "item_xml", F.abs("delta").alias("n"))


def duplicate_items(items: DataFrame) -> DataFrame:
    """Item texts listed more than once among a cell's current items."""
    return (items.groupBy("request_code", "deal_month", "item_xml")
            .agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))
