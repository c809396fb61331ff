"""Extracts the article of each web page with a wrapper that is inferred from all pages of its host."""

from collections.abc import Iterable
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.arrays import slice_by_size
from spokeflow.llm.batches import Batches
from spokeflow.llm.html_tokens import parse_page
from spokeflow.llm.site_models import (
    SiteModel,
    select_article_slots,
    build_page_model,
    read_model,
)
from spokeflow.llm.wrappers import Aligner, Pattern
from spokeflow.operators.broadcasts import JOIN_SIDE_LIMIT_BYTES
from spokeflow.sources.scratch import materialize

_MODEL_SCHEMA_DDL = "host string, part int, wrapper string, slots string"
_MODEL_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "part": pa.int32(),
        "wrapper": pa.string(),
        "slots": pa.string(),
    }
)
_BYTES_PER_BATCH = 4 << 20
_MODELS_PER_BATCH = 256
_PARTITIONS_BY_LEVEL = (1024, 1)


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(
        F.regexp_extract(
            "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        )
    )
    html = F.coalesce("html", F.lit("")).cast("binary")
    return pages.select(
        "page_id", "url", F.coalesce(host, F.lit("")).alias("host"), html.alias("html")
    )


def _parse_page_batches(
    pages: Batches,
) -> Iterable[tuple[pa.RecordBatch, Iterable[tuple[Pattern, list[str]]]]]:
    """Yield batches of a few megabytes, each with its parsed pages."""
    for batch in pages:
        for rows in (
            batch[chunk]
            for chunk in slice_by_size(
                pc.binary_length(batch["html"]).to_numpy(), _BYTES_PER_BATCH
            )
        ):
            yield rows, (
                parse_page(html.decode(errors="replace"))
                for html in rows["html"].to_pylist()
            )


def _models_to_batch(models: Iterable[tuple[str, int, SiteModel]]) -> pa.RecordBatch:
    rows = [
        dict(zip(_MODEL_SCHEMA.names, (host, part, *model.to_json())))
        for host, part, model in models
    ]
    return pa.RecordBatch.from_pylist(rows, _MODEL_SCHEMA)


def _summarise_by_layout(pages: Batches) -> Batches:
    """Pre-aggregate each batch of pages into one model per host and layout."""
    for rows, parsed in _parse_page_batches(pages):
        aligner, models = Aligner(), {}
        for host, (page, blocks) in zip(rows["host"].to_pylist(), parsed):
            model = build_page_model(page, blocks, aligner)
            key = host, model.wrapper
            models[key] = models[key].plus(model, aligner) if key in models else model
        yield _models_to_batch((host, 0, model) for (host, _), model in models.items())


def _align_models(rows: Iterable[dict]) -> SiteModel:
    """Align sorted models sequentially. Identical layouts are merged first, so partitioning does not affect the result."""

    def merge(left: SiteModel, right: SiteModel) -> SiteModel:
        return left.plus(right, Aligner())

    models = (read_model(row["wrapper"], row["slots"]) for row in rows)
    return reduce(
        merge,
        (
            reduce(merge, group)
            for _, group in groupby(models, lambda model: model.wrapper)
        ),
    )


def _merge_models(models: Batches) -> Batches:
    chunks = (
        batch.slice(start, _MODELS_PER_BATCH)
        for batch in models
        for start in range(0, len(batch), _MODELS_PER_BATCH)
    )
    groups = groupby(
        (row for rows in chunks for row in rows.to_pylist()), itemgetter("host", "part")
    )
    return map(
        _models_to_batch,
        batched(
            ((*key, _align_models(rows)) for key, rows in groups), _MODELS_PER_BATCH
        ),
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer the ``wrapper`` and ``slots`` summary of each ``host`` from all its pages, and return both as JSON.

    No HTML is shuffled. Each task pre-aggregates its pages by layout. A host's layouts are then aligned
    in parallel across partitions, and the partial results are aligned with each other.
    """
    models = (
        _with_host(pages)
        .filter(F.col("host") != "")
        .select("host", "html")
        .mapInArrow(_summarise_by_layout, _MODEL_SCHEMA_DDL)
    )
    for n_partitions in _PARTITIONS_BY_LEVEL:
        partitioned = models.withColumn(
            "part", F.pmod(F.hash("wrapper"), n_partitions)
        ).repartition("host", "part")
        models = partitioned.sortWithinPartitions("host", "part", "wrapper").mapInArrow(
            _merge_models, _MODEL_SCHEMA_DDL
        )
    return models.drop("part")


def _extract_articles(pages: Batches) -> Batches:
    for rows, parsed in _parse_page_batches(pages):
        aligner, site_models, slot_cache, texts = Aligner(), {}, {}, []
        hosts = rows["host"].to_pylist()
        for host, wrapper, slots, (page, blocks) in zip(
            hosts, rows["wrapper"], rows["slots"], parsed
        ):
            layout = aligner.generalise(page)
            if host not in site_models:
                site_models[host] = (
                    read_model(wrapper.as_py(), slots.as_py())
                    if wrapper.is_valid
                    else None
                )
            site_model = site_models[host]
            if site_model is None or not site_model.covers(layout, aligner):
                article_slots = select_article_slots(
                    layout, build_page_model(page, blocks, aligner), aligner
                )
            elif (article_slots := slot_cache.get((host, layout))) is None:
                article_slots = slot_cache[host, layout] = select_article_slots(
                    layout, site_model, aligner
                )
            slot_blocks = (
                (article_slots.get(slot), block)
                for slot, block in zip(aligner.slots(page, layout), blocks)
            )
            texts.append(
                " ".join(
                    block
                    for slot, block in slot_blocks
                    if slot and not slot.is_constant(block)
                )
            )
        yield rows.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The text joins the blocks in the article's slots with spaces, excluding boilerplate that is constant across the
    host's pages. It is empty for null HTML and for pages without an article. ``wrappers`` may come from an earlier
    call to :func:`infer_wrappers`. A page without a URL, or one that does not match its host's wrapper, falls back
    to a single-page model. Duplicate rows are preserved.
    """
    wrappers = materialize(infer_wrappers(pages)) if wrappers is None else wrappers
    n_bytes = (
        wrappers.agg(F.sum(sum(map(F.octet_length, wrappers.columns)))).first()[0] or 0
    )
    # Above the broadcast limit, pages are shuffled by host and Spark's skew join splits the large hosts.
    hinted_wrappers = wrappers.hint(
        "broadcast" if n_bytes <= JOIN_SIDE_LIMIT_BYTES else "merge"
    )
    return (
        _with_host(pages)
        .join(hinted_wrappers, "host", "left")
        .mapInArrow(_extract_articles, "page_id bigint, url string, text string")
    )
