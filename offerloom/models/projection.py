"""Two-dimensional PCA projection of the products' latent factors."""

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from offerloom.operators.totals import scalar
from offerloom.runtime import materialise
from offerloom.sources.validation import InvalidInput


def add_pca_projection(products: DataFrame) -> DataFrame:
    """Add the centred coordinates of ``factors`` on their first two principal components.

    ``explained_1`` and ``explained_2`` hold the explained variance ratio of each component.
    """
    vectors = materialise(products.withColumn("vector", array_to_vector("factors")))
    if vectors.count() < 2:
        raise InvalidInput("A map of the products needs at least two rated products")
    pca = PCA(k=2, inputCol="vector", outputCol="projected").fit(vectors)
    projected = pca.transform(vectors).withColumn("point", vector_to_array("projected"))
    axes = {1: col("point")[0], 2: col("point")[1]}
    return projected.select(
        *products.columns,
        *[
            (axis - scalar(projected, avg(axis))).alias(f"pc{n}")
            for n, axis in axes.items()
        ],
        *[
            lit(float(pca.explainedVariance[n - 1])).alias(f"explained_{n}")
            for n in axes
        ],
    )
