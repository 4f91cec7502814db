"""Feature preparation, sales segmentation and the customer-type classifier."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Seed for all random operations, so that runs are reproducible.
SEED = 42

# Target column for the classifier, also used to stratify its data split.
LABEL_COLUMN = "customer_type"

# Features used to cluster sales or customers into segments.
FEATURE_COLUMNS = ("sale_amount_z", "margin_z", "quantity_z")
