"""Feature transformers: thin, named entry points over ``pyspark.ml.feature`` with the settings the jobs
use as defaults.  Each returns the transformed frame (fitting first where the transformer is an estimator)."""

from __future__ import annotations

from pyspark.ml import feature as FT
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tokenize(df: DataFrame, col: str, out: str = "words") -> DataFrame:
    """Lower-case and split on white space."""
    return FT.Tokenizer(inputCol=col, outputCol=out).transform(df)


def regex_tokenize(df: DataFrame, col: str, pattern: str = r"\W", gaps: bool = True, out: str = "words", min_len: int = 1) -> DataFrame:
    """Split on (gaps) or match a pattern, lower-cased, dropping tokens shorter than ``min_len``."""
    return FT.RegexTokenizer(inputCol=col, outputCol=out, pattern=pattern, gaps=gaps, minTokenLength=min_len).transform(df)


def remove_stop_words(df: DataFrame, col: str, extra: list[str] | None = None, out: str = "filtered") -> DataFrame:
    """Drop English (plus ``extra``) stop words, ignoring case."""
    words = FT.StopWordsRemover.loadDefaultStopWords("english") + list(extra or [])
    return FT.StopWordsRemover(inputCol=col, outputCol=out, stopWords=words, caseSensitive=False).transform(df)


def ngrams(df: DataFrame, col: str, n: int = 2, out: str = "ngrams") -> DataFrame:
    return FT.NGram(n=n, inputCol=col, outputCol=out).transform(df)


def hashing_tf(df: DataFrame, col: str, num_features: int = 1 << 18, out: str = "tf") -> DataFrame:
    return FT.HashingTF(inputCol=col, outputCol=out, numFeatures=num_features).transform(df)


def count_vectorize(df: DataFrame, col: str, vocab_size: int = 1 << 18, min_df: float = 1.0, vocabulary: list[str] | None = None, out: str = "counts") -> DataFrame:
    """Term counts over a learned vocabulary, or over a given one."""
    if vocabulary is not None:
        model = FT.CountVectorizerModel.from_vocabulary(vocabulary, inputCol=col, outputCol=out)
    else:
        model = FT.CountVectorizer(inputCol=col, outputCol=out, vocabSize=vocab_size, minDF=min_df).fit(df)
    return model.transform(df)


def idf_weight(df: DataFrame, col: str, min_doc_freq: int = 0, out: str = "tfidf") -> DataFrame:
    """``tf × ln((N + 1) / (df + 1))`` over a term-count vector column; rarer terms than the minimum weigh 0."""
    return FT.IDF(inputCol=col, outputCol=out, minDocFreq=min_doc_freq).fit(df).transform(df)


def word2vec(df: DataFrame, col: str, size: int = 100, min_count: int = 5, seed: int = 42, out: str = "vector"):
    """Word embeddings; the transformed column is the mean of a document's word vectors.  Returns (model, frame)."""
    model = FT.Word2Vec(vectorSize=size, minCount=min_count, seed=seed, inputCol=col, outputCol=out).fit(df)
    return model, model.transform(df)


def binarize(df: DataFrame, col: str, threshold: float = 0.5, out: str = "binary") -> DataFrame:
    """1.0 when strictly above the threshold."""
    return FT.Binarizer(threshold=threshold, inputCol=col, outputCol=out).transform(df.withColumn(col, F.col(col).cast("double")))


def bucketize(df: DataFrame, col: str, splits: list[float], out: str = "bucket") -> DataFrame:
    """Index of the ``[lo, hi)`` interval; the last interval is closed."""
    return FT.Bucketizer(splits=splits, inputCol=col, outputCol=out, handleInvalid="keep").transform(df.withColumn(col, F.col(col).cast("double")))


def quantile_discretize(df: DataFrame, col: str, buckets: int = 3, relative_error: float = 0.001, out: str = "bucket") -> DataFrame:
    return FT.QuantileDiscretizer(numBuckets=buckets, inputCol=col, outputCol=out, relativeError=relative_error).fit(df).transform(df)


def string_index(df: DataFrame, col: str, out: str | None = None):
    """Category to index by descending frequency (ties alphabetical).  Returns (model, frame).

    Rows without a category are left out, so that indexes stand for known categories only.
    """
    model = FT.StringIndexer(inputCol=col, outputCol=out or f"{col}_index", stringOrderType="frequencyDesc", handleInvalid="skip").fit(df)
    return model, model.transform(df)


def index_to_string(df: DataFrame, col: str, labels: list[str] | None = None, out: str = "category") -> DataFrame:
    """Index back to category, from the column's metadata or a given list."""
    t = FT.IndexToString(inputCol=col, outputCol=out)
    if labels is not None:
        t = t.setLabels(labels)
    return t.transform(df)


def one_hot(df: DataFrame, col: str, out: str = "one_hot") -> DataFrame:
    """Indicator vector of an index column, without the last category."""
    return FT.OneHotEncoder(inputCols=[col], outputCols=[out], dropLast=True).fit(df).transform(df)


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    return FT.VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep").transform(df)


def slice_vector(df: DataFrame, col: str, indices: list[int] | None = None, names: list[str] | None = None, out: str = "sliced") -> DataFrame:
    t = FT.VectorSlicer(inputCol=col, outputCol=out)
    if indices:
        t = t.setIndices(indices)
    if names:
        t = t.setNames(names)
    return t.transform(df)


def interact(df: DataFrame, cols: list[str], out: str = "interaction") -> DataFrame:
    """All products taking one value from each input column or vector."""
    return FT.Interaction(inputCols=cols, outputCol=out).transform(df)


def polynomial_expand(df: DataFrame, col: str, degree: int = 3, out: str = "poly") -> DataFrame:
    return FT.PolynomialExpansion(degree=degree, inputCol=col, outputCol=out).transform(df)


def elementwise_product(df: DataFrame, col: str, weights: list[float], out: str = "scaled") -> DataFrame:
    from pyspark.ml.linalg import Vectors

    return FT.ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol=col, outputCol=out).transform(df)


def dct(df: DataFrame, col: str, inverse: bool = False, out: str = "dct") -> DataFrame:
    """Orthonormal DCT-II of each vector (or its inverse)."""
    return FT.DCT(inverse=inverse, inputCol=col, outputCol=out).transform(df)


def normalize(df: DataFrame, col: str, p: float = 2.0, out: str = "normed") -> DataFrame:
    return FT.Normalizer(p=p, inputCol=col, outputCol=out).transform(df)


def standard_scale(df: DataFrame, col: str, mean: bool = False, std: bool = True, out: str = "scaled") -> DataFrame:
    return FT.StandardScaler(withMean=mean, withStd=std, inputCol=col, outputCol=out).fit(df).transform(df)


def scale_with(df: DataFrame, col: str, means: list[float], stds: list[float], out: str = "scaled") -> DataFrame:
    """Standardise an array column with given statistics (0 where a deviation is 0)."""
    m = F.array(*[F.lit(float(v)) for v in means])
    s = F.array(*[F.lit(float(v)) for v in stds])
    centred = F.zip_with(F.col(col), m, lambda x, mu: x - mu)
    return df.withColumn(out, F.zip_with(centred, s, lambda x, sd: F.when(sd != 0, x / sd).otherwise(F.lit(0.0))))


def min_max_scale(df: DataFrame, col: str, out: str = "scaled") -> DataFrame:
    return FT.MinMaxScaler(inputCol=col, outputCol=out).fit(df).transform(df)


def max_abs_scale(df: DataFrame, col: str, out: str = "scaled") -> DataFrame:
    return FT.MaxAbsScaler(inputCol=col, outputCol=out).fit(df).transform(df)


def r_formula(df: DataFrame, formula: str) -> DataFrame:
    """``y ~ a + b`` to ``features`` and ``label``, encoding string columns."""
    return FT.RFormula(formula=formula).fit(df).transform(df)


def sql_transform(df: DataFrame, statement: str) -> DataFrame:
    """SQL over ``__THIS__`` as a pipeline stage."""
    return FT.SQLTransformer(statement=statement).transform(df)


def vector_column_to_array(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, vector_to_array(col))
