"""Export small report tables as single CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.sources.files import HadoopFileSystem

# Avoids Spark's scientific notation (e.g. 2.5E7), with enough decimal places for any double.
_PLAIN_DECIMAL = "0.0" + "#" * 339


def write_csv_file(df: DataFrame, path: str, order_by: Sequence[Column | str]) -> None:
    """Write a summary table to a single CSV file with a header, overwriting any existing file.

    Nulls become empty fields. The write runs in a single task, so avoid it for payment-level data.
    """
    formatted_cols = [
        (
            F.call_function("format_number", F.col(name), F.lit(_PLAIN_DECIMAL)).alias(
                name
            )
            if dtype == "double"
            else F.col(name)
        )
        for name, dtype in df.dtypes
    ]
    fs = HadoopFileSystem(df.sparkSession, path)
    with fs.own_folder(beside=path) as temp_dir:
        sorted_df = df.coalesce(1).sortWithinPartitions(*order_by)
        sorted_df.select(*formatted_cols).write.csv(temp_dir, header=True)
        (part_file,) = (
            name for name in fs.names_in(temp_dir) if name.startswith("part-")
        )
        fs.copy(f"{temp_dir}/{part_file}", path)
