"""The log-gamma function, which Spark SQL does not provide."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import log

STIRLING_SHIFT = 8


def log_gamma(value: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifted for 1e-11 accuracy on positive values."""
    shifted = value + float(STIRLING_SHIFT)
    inverse_square = 1 / (shifted * shifted)
    tail = 1 / 1260 - inverse_square / 1680
    series = 1 / 12 - inverse_square * (1 / 360 - inverse_square * tail)
    stirling = (shifted - 0.5) * log(shifted) - shifted + math.log(2 * math.pi) / 2
    return (
        stirling
        + series / shifted
        - log(math.prod(value + float(k) for k in range(STIRLING_SHIFT)))
    )
