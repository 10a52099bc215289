"""Time-based train/test split: hold out the latest day and train on all earlier days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quoteloom.analytics.market import SLOTS_PER_DAY


def split_train_test_by_day(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(train, test)``, where the test set has the examples whose ``slot`` starts on the latest UTC date."""
    (last_slot,) = examples.agg(F.max("slot")).first()
    is_test = col("slot") >= (last_slot or 0) // SLOTS_PER_DAY * SLOTS_PER_DAY
    return examples.filter(~is_test), examples.filter(is_test)
