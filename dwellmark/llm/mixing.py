"""Mix the sources of a corpus to target weights by upsampling and downsampling documents.

A source whose target is ``rate`` times its size emits each document ``floor(rate)`` times, and once
more if a hash of the document's id falls below the fractional part of ``rate``. Everything is a DataFrame
operation, including the sources table, so this scales to one source per web host.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    conv,
    explode,
    expr,
    floor,
    left,
    lit,
    md5,
    regexp_count,
    struct,
)

from dwellmark.functions.sql import assign, literal, named_columns, quote
from dwellmark.llm.batches import columns_except
from dwellmark.operators.joins import materialize_lookup
from dwellmark.operators.ordering import with_row_numbers, with_running_totals

# Thirteen hexadecimal digits are 52 bits, which a double represents exactly.
_DRAW_DIGITS = 13


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    n_words = regexp_count(col(quote(text)), lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(n_words, lit(0)).cast("bigint")


def source_sizes(docs: DataFrame, size: Column, source: str = "source") -> DataFrame:
    """Sum ``size`` per ``source`` as ``source_size``. Null sources form their own group, and null sizes count as 0."""
    total_size = coalesce(F.sum(size), lit(0)).alias("source_size")
    return docs.groupBy(col(quote(source)).alias("source")).agg(total_size)


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column, assigning ``weights`` round-robin to the sources in code point order, nulls last."""
    weights_sql = ", ".join(literal(float(weight)) for weight in weights)
    ranked = with_row_numbers(sources, [], [asc_nulls_last("source")])
    return assign(
        ranked, weight=f"array({weights_sql})[int((position - 1) % {len(weights)})]"
    ).drop("position")


def compute_capped_targets(
    sources: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Compute each source's target size from its ``weight``, returning ``source``, ``source_size`` and ``target``.

    A budget of ``total_share`` times the total size is allocated in proportion to weight. Each target is
    capped at ``max_repeats`` times its source's size, and the excess is redistributed until none exceeds its cap.
    Sources with a null or non-positive weight get a target of 0.
    """
    with_caps = sources.selectExpr(
        "source",
        "source_size",
        "greatest(double(weight), 0D) AS weight",
        f"if(weight > 0, source_size * {literal(float(max_repeats))}, 0D) AS cap",
    )
    order_by = [expr("try_divide(cap, weight)"), "source"]
    ranked = with_running_totals(
        with_caps, [], order_by, {"caps_so_far": "cap", "weights_so_far": "weight"}
    )
    total_size, total_weight = ranked.selectExpr(
        "coalesce(sum(source_size), 0)", "coalesce(sum(weight), 0D)"
    ).first()
    # Sources reach their caps in this order. Capping all preceding sources gives the rest a candidate allocation
    # per unit of weight. Capping too few or too many underestimates it, so the maximum is the correct value.
    remaining_budget = (
        f"{literal(float(total_share * total_size))} - (caps_so_far - cap)"
    )
    uncapped_weight = (
        f"greatest({literal(total_weight)} - (weights_so_far - weight), weight)"
    )
    unit_share = ranked.filter("weight > 0").selectExpr(
        f"coalesce(max(({remaining_budget}) / {uncapped_weight}), 0D)"
    )
    return ranked.select(
        "source",
        "source_size",
        *named_columns(target=f"least(cap, weight * {literal(unit_share.first()[0])})"),
    )


def mix_sources(
    docs: DataFrame,
    targets: DataFrame,
    source: str = "source",
    doc_id: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` to the per-source targets by repeating or dropping rows, leaving their values unchanged.

    ``targets`` has one row per ``source`` with ``source_size`` and ``target``. The documents are not
    shuffled unless that table is too large to broadcast. A source with no target or size 0 yields no
    rows. Rows with the same id, including null, share one random draw. Empty input returns no rows.
    """
    rates = materialize_lookup(
        targets.selectExpr(
            "source", "coalesce(try_divide(target, source_size), 0D) AS rate"
        )
    )
    digest = md5(concat_ws(":", lit(str(seed)), docs[quote(doc_id)].cast("string")))
    uniform_draw = conv(left(digest, lit(_DRAW_DIGITS)), 16, 10).cast("bigint") / float(
        16**_DRAW_DIGITS
    )
    n_copies = floor(rates["rate"]) + (uniform_draw < rates["rate"] % 1).cast("int")
    docs_with_rates = docs.join(rates, docs[quote(source)].eqNullSafe(rates["source"]))
    exploded_copies = explode(array_repeat(lit(True), n_copies.cast("int")))
    return docs_with_rates.select(
        struct(*columns_except(docs, [])).alias("row"), exploded_copies
    ).select("row.*")
