"""File delivery tracking, used to distinguish new deliveries from replays."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, lit, xxhash64

from monthwise.sources.tables import Table


class DeliveryLog:
    """A log of the files in each delivery to a table. Files are identified by path, size and modification time."""

    def __init__(self, table: Table) -> None:
        self._table = table

    def admit(self, df: DataFrame, name: str | None = None) -> str:
        """Record the input files of ``df``, and return the delivery ID under which to apply them.

        Without ``name``, the ID is derived from the files, and a partial overlap with earlier deliveries is rejected.
        A new ``name`` allows files to be reprocessed; an existing ``name`` must refer to the same files as before.
        """
        input_files = df.sparkSession.read.format("binaryFile").load(
            [unquote(path) for path in df.inputFiles()]
        )
        fingerprints = input_files.select(
            "path", xxhash64("path", "length", "modificationTime").alias("stamp")
        )
        signature = fingerprints.agg(bit_xor("stamp")).first()[0] or 0
        delivery_id = name or f"files-{signature % 2**64:016x}"
        if self._table.holds(delivery_id):
            if (
                not self._table.read()
                .filter(f"delivery = '{delivery_id}' AND signature != {signature}L")
                .isEmpty()
            ):
                raise ValueError(
                    f"The delivery {delivery_id} had other files; give these a new name"
                )
            return delivery_id
        if name is None and self._table.exists():
            if duplicate := fingerprints.join(
                self._table.read(), "stamp", "left_semi"
            ).first():
                raise ValueError(
                    f"{duplicate['path']} came with an earlier delivery; name this one to apply it again"
                )
        delivery_cols = {
            "delivery": lit(delivery_id),
            "signature": lit(signature).cast("bigint"),
        }
        self._table.append(fingerprints.withColumns(delivery_cols), delivery_id)
        return delivery_id
