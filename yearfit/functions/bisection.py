"""Binary search over sorted array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def count_at_most(sorted_array: Column, max_size: int, value: Column) -> Column:
    """Count the elements <= ``value`` in an ascending array of up to ``max_size`` elements; 0 if ``value`` is null."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(
        lit([2**power for power in range(max_size.bit_length(), -1, -1)]),
        lit(0),
        advance,
    )
