"""tastebud: batch and streaming analytics over product reviews, built on Spark.

The library answers three questions about a review export, at any scale Spark
can read:

* which products each year drew the most reviews, and which words their
  reviewers used most (:mod:`tastebud.plans.products`);
* how much other readers appreciate each reviewer, as the mean helpfulness
  of their reviews (:mod:`tastebud.plans.users`);
* which reviewers share tastes, as groups of users who liked the same
  products (:mod:`tastebud.plans.affinity`).

Around those jobs sit the ingestion of raw CSV deliveries
(:mod:`tastebud.sources`), data-quality checks (:mod:`tastebud.plans.quality`),
approximate and learned variants (:mod:`tastebud.plans.approx`,
:mod:`tastebud.plans.learn`), a scale-up generator
(:mod:`tastebud.plans.synth`) and jobs over the live review feed
(:mod:`tastebud.streaming`).

Every job is a function from DataFrames to a DataFrame. Jobs that rank, iterate
or fit a model run Spark work when called; the others wait for a sink.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]
__version__ = "0.1.0"

# Functions this package hands to Python workers (grouped-map and stateful
# pandas functions) travel with their code, so workers need not be able to
# import the package themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
