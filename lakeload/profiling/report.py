"""Build a full table profile and render it as an HTML report."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from html import escape
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakeload.profiling import estimates, statistics
from lakeload.profiling.frequencies import ValueFrequencies
from lakeload.session import run_concurrently, create_small_df

# In sections with multiple rows per profiled column, one of these columns identifies the row.
_ITEM_COLUMNS = ("percent_level", "bin_number", "value_rank")

_REPORT_CSS = """
body { font: 14px system-ui, sans-serif; margin: 2rem; }
nav a { margin-right: 1rem; }
table { border-collapse: collapse; }
th, td { border-bottom: 1px solid #ddd; padding: 0.2rem 0.8rem; text-align: left; vertical-align: top; }
td { white-space: pre-wrap; overflow-wrap: anywhere; }
td.number { text-align: right; font-variant-numeric: tabular-nums; white-space: nowrap; }
"""


def _get_exact_sections(df: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    frequencies = ValueFrequencies.of(df).stored()
    return {
        "overview": frequencies.overview,
        "cardinality": frequencies.cardinality,
        "quantiles": frequencies.quantiles,
        "frequent_values": frequencies.most_frequent,
    }


def _get_approx_sections(df: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    return {
        "overview": partial(statistics.null_stats, df),
        "cardinality": partial(estimates.estimate_cardinality, df),
        "quantiles": partial(estimates.estimate_quantiles, df),
    }


def _collect_section(builder: Callable[[], DataFrame]) -> pa.Table:
    return builder().toArrow()


def _is_number(value: Any) -> bool:
    return isinstance(value, int | float)


def _render_cell(value: Any) -> str:
    if _is_number(value):
        return f'<td class="number">{value:{"," if isinstance(value, int) else ",.10g"}}</td>'
    return f"<td>{'' if value is None else escape(str(value))}</td>"


def _format_heading(name: str) -> str:
    return escape(name.replace("_", " ").capitalize())


@dataclass(frozen=True)
class Profile:
    """Metrics grouped into named ``sections``. Each has a bounded number of rows per column at any table size."""

    sections: Mapping[str, pa.Table]

    @classmethod
    def overview_of(cls, df: DataFrame) -> Profile:
        """Build a profile with only the types and overview sections, using a single scan."""
        return cls._of(df, {"overview": ValueFrequencies.of(df).overview})

    @classmethod
    def of(cls, df: DataFrame, exact: bool = True) -> Profile:
        """Build a full profile. If not ``exact``, estimate distinct counts and quantiles to avoid shuffling values."""
        base_sections = _get_exact_sections(df) if exact else _get_approx_sections(df)
        stats_functions = {
            "numbers": statistics.numeric_stats,
            "histograms": statistics.histogram,
            "time_ranges": statistics.time_range,
            "text_checks": statistics.string_stats,
        }
        return cls._of(
            df,
            base_sections
            | {
                name: partial(stats_fn, df)
                for name, stats_fn in stats_functions.items()
            },
        )

    @classmethod
    def _of(
        cls, df: DataFrame, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> Profile:
        tables = run_concurrently(
            df.sparkSession,
            (partial(_collect_section, builder) for builder in builders.values()),
        )
        types_table = pa.table(
            {
                "column_name": df.columns,
                "data_type": [data_type for _, data_type in df.dtypes],
            }
        )
        return cls({"types": types_table, **dict(zip(builders, tables))})

    def rows(self, section: str) -> list[dict[str, Any]]:
        """Return the rows of a section in the table's column order."""
        positions = {
            name: index
            for index, name in enumerate(
                self.sections["types"]["column_name"].to_pylist()
            )
        }
        rows = self.sections[section].to_pylist()
        return sorted(
            rows,
            key=lambda row: (
                positions[row["column_name"]],
                *(row.get(key, 0) for key in _ITEM_COLUMNS),
            ),
        )

    def figures(self, spark: SparkSession) -> DataFrame:
        """Return one row per metric, for storing profiles and comparing them over time.

        ``item`` is the percentile, bin number or rank in sections that have one, and 0 otherwise.
        """
        metric_rows = []
        for section in self.sections:
            for row in self.rows(section):
                column_name = row.pop("column_name")
                item = sum(row.pop(key, 0) for key in _ITEM_COLUMNS)
                for metric, value in row.items():
                    value_number = float(value) if _is_number(value) else None
                    value_text = (
                        None if value is None or _is_number(value) else str(value)
                    )
                    metric_rows.append(
                        (section, column_name, item, metric, value_number, value_text)
                    )
        schema = "section string, column_name string, item int, figure string, value_number double, value_text string"
        return create_small_df(spark, metric_rows, schema)

    def html(self, title: str) -> str:
        """Render the profile as a self-contained HTML page. All names and values are escaped."""
        links = "".join(
            f'<a href="#{section}">{_format_heading(section)}</a>'
            for section in self.sections
        )
        parts = [
            '<!DOCTYPE html>\n<html lang="en"><head><meta charset="utf-8">',
            f"<title>{escape(title)}</title><style>{_REPORT_CSS}</style></head>",
            f"<body><h1>{escape(title)}</h1><nav>{links}</nav>",
        ]
        for section, table in self.sections.items():
            parts.append(f'<h2 id="{section}">{_format_heading(section)}</h2><table>')
            parts.append(
                f"<tr>{''.join(f'<th>{_format_heading(name)}</th>' for name in table.column_names)}</tr>"
            )
            parts.extend(
                f"<tr>{''.join(map(_render_cell, row.values()))}</tr>"
                for row in self.rows(section)
            )
            parts.append("</table>")
        return "\n".join([*parts, "</body></html>\n"])
