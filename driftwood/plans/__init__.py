"""Jobs over a folder of Parquet tables, one module per workflow.

The ``.sql`` files beside the modules are DuckDB statements that restate some queries independently, for checking
their results; each computes what its name says over the tables registered as views under their names.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The text of ``<name>.sql`` in this package."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def composed(name: str) -> str:
    """A statement with its shared parts filled in: ``__PREDICTIONS__`` and ``__INPUTS__`` (the record
    statements), ``__RATES__`` (quality rates with NULLs filled), ``__BACKTEST__`` (the naive backtest), ``__DEMAND__`` (the cleaned weekly demand) and
    ``__COMPLETE__`` (baseline and production rows with every feature, in long form)."""
    text = statement(name).replace("__BACKTEST__", statement("naive_backtest"))
    text = text.replace("__RATES__", statement("_filled_rates").strip())
    text = text.replace("__SOURCE_DRIFT__", statement("source_drift")).replace("__FORMATTED__", statement("formatted_predictions"))
    text = text.replace("__COMPLETE__", statement("_complete_sides").strip())
    text = text.replace("__HITS__", statement("best_trace_hits"))
    text = text.replace("__LABELLED__", statement("_labelled").strip())
    text = text.replace("__RATINGS__", statement("_ratings").strip())
    text = text.replace("__LOOKUPS__", statement("retrieval_lookups"))
    if "__TREES_BODY__" in text:
        body = statement("span_trees").split("WITH RECURSIVE ", 1)[1]
        head, final = body.rsplit("\nSELECT CASE WHEN k > 1", 1)
        text = text.replace("__TREES_BODY__", head + ",\ntrees AS (SELECT CASE WHEN k > 1" + final.rstrip() + ")")
    text = text.replace("__SPANS__", statement("clean_spans"))
    return (text.replace("__DEMAND__", statement("_demand_weeks").strip())
            .replace("__PREDICTIONS__", statement("prediction_records"))
            .replace("__INPUTS__", statement("inference_records")))
