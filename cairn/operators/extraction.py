"""HTML extraction as a Spark job over a table of pages.

Pages are parsed where they are stored, one Arrow batch at a time, by
``mapInPandas``; only the carried columns and the HTML column enter Python,
and only the carried columns and the extracted texts come back. The parsing
helper is shipped to the executors by value, so they do not need this package
installed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from cairn.functions import html as html_helper

cloudpickle.register_pickle_by_value(html_helper)


def html_select_first(pages: DataFrame, column: str, fields: dict[str, str],
                      keep: list[str] | None = None) -> DataFrame:
    """Add one text column per ``{name: selector}``: the first match's stripped text.

    ``keep`` lists the columns carried through (all but ``column`` by default).
    NULL HTML and pages without a match give NULL.
    """
    keep = [c for c in pages.columns if c != column] if keep is None else list(keep)
    names = list(fields)
    selectors = [html_helper.parse_selector(fields[n]) for n in names]
    carried = pages.select(*keep, column)
    schema = StructType([carried.schema[c] for c in keep] + [StructField(n, StringType(), True) for n in names])
    first_texts = html_helper.first_texts

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [first_texts(page if isinstance(page, str) else None, selectors) for page in batch[column]]
            out = batch[keep].copy()
            for i, name in enumerate(names):
                out[name] = [t[i] for t in texts]
            yield out

    return carried.mapInPandas(extract, schema)


def html_text_by_id(pages: DataFrame, column: str, element_id: str, name: str,
                    keep: list[str] | None = None) -> DataFrame:
    """Stripped text of the first element whose id is ``element_id``."""
    return html_select_first(pages, column, {name: f"#{element_id}"}, keep)
