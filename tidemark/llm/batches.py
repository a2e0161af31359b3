"""Runs Python over texts in steps of bounded size, whatever the length of single texts."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, types as T

# Characters whose results are made and handed on together.
STEP_CHARS = 1 << 21


def map_texts(rows: DataFrame, text: str, make: Callable[[list], dict[str, object]], added: str) -> DataFrame:
    """``rows`` with the columns ``added`` (a DDL text) in place of ``text``.

    ``make`` takes a list of texts, nulls among them, and gives the values of each
    added column. A worker holds the results of one step at a time.
    """
    new = T.DataType.fromDDL(added)
    kept = [c for c in rows.columns if c != text]

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_type

        for batch in batches:
            texts = batch.column(text)
            for start, size in _steps(texts):
                made = make(texts.slice(start, size).to_pylist())
                columns = [batch.column(c).slice(start, size) for c in kept]
                columns += [pa.array(made[f.name], to_arrow_type(f.dataType)) for f in new.fields]
                yield pa.RecordBatch.from_arrays(columns, [*kept, *new.names])

    return rows.mapInArrow(run, T.StructType([rows.schema[c] for c in kept] + new.fields))


def _steps(texts) -> Iterator[tuple[int, int]]:
    import pyarrow.compute as pc

    start, chars = 0, 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        chars += size
        if chars >= STEP_CHARS:
            yield start, i + 1 - start
            start, chars = i + 1, 0
    if start < len(texts):
        yield start, len(texts) - start
