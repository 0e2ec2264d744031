"""Model fitting and scoring.

Closed-form models (least squares, Gaussian naive Bayes) are fitted from distributed
moments: one aggregation pass returns a handful of numbers per class or fold, and only
those reach the driver. Iterative and tree models are MLlib estimators, each fit a
series of distributed jobs. Ensembles submit their members from a small thread pool so
the cluster works on several fits at once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def run_parallel(tasks: Sequence[Callable[[], object]], max_workers: int = 4) -> list:
    """Run independent Spark jobs concurrently from driver threads; results in order."""
    if len(tasks) <= 1 or max_workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Pack the feature columns into one vector column (plain doubles, no metadata)."""
    cast = df.withColumns({f"__f{i}": _c(f).cast("double") for i, f in enumerate(features)})
    va = VectorAssembler(inputCols=[f"__f{i}" for i in range(len(features))], outputCol=out,
                         handleInvalid="keep")
    return va.transform(cast).drop(*[f"__f{i}" for i in range(len(features))])


def probability_of(label_index: int = 1, col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[label_index]


# ---------------------------------------------------------------------------------------
# Least squares from moments
# ---------------------------------------------------------------------------------------
@dataclass
class LinearFit:
    features: list[str]
    coefficients: list[float]
    intercept: float

    def predict(self) -> Column:
        expr = F.lit(float(self.intercept))
        for f, w in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(w)) * _c(f).cast("double")
        return expr

    def terms(self, spark) -> DataFrame:
        rows = [(f, float(w)) for f, w in zip(self.features, self.coefficients)]
        rows.append(("intercept", float(self.intercept)))
        return spark.createDataFrame(rows, "term string, coefficient double")


def _moment_aggs(names: Sequence[str]) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(_c(v)).alias(f"m{i}") for i, v in enumerate(names)]
    for i in range(len(names)):
        for j in range(i, len(names)):
            aggs.append(F.covar_pop(_c(names[i]), _c(names[j])).alias(f"c{i}_{j}"))
    return aggs


def _moments_from_row(row, k: int) -> tuple[int, np.ndarray, np.ndarray]:
    n = int(row["n"])
    mean = np.array([row[f"m{i}"] or 0.0 for i in range(k)], dtype=float)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"c{i}_{j}"] or 0.0
            cov[i, j] = cov[j, i] = v
    return n, mean, cov * n  # co-moment sums


def _pooled(parts: Sequence[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
    """Moments of several sets of rows taken together (parallel-axis rule)."""
    n = sum(p[0] for p in parts)
    mean = sum(p[0] * p[1] for p in parts) / n
    return n, mean, sum(p[2] + p[0] * np.outer(p[1] - mean, p[1] - mean) for p in parts)


def _solve(n: int, mean: np.ndarray, comoment: np.ndarray, features: list[str]) -> LinearFit:
    p = len(features)
    sxx, sxy = comoment[:p, :p] / n, comoment[:p, p] / n
    w = np.linalg.pinv(sxx, rcond=1e-12, hermitian=True) @ sxy
    b = mean[p] - mean[:p] @ w
    return LinearFit(list(features), [float(x) for x in w], float(b))


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str) -> LinearFit:
    """Ordinary least squares with an unpenalized intercept; the least-norm solution when
    several minimize. One pass of numerically stable co-moment aggregates."""
    names = [*features, label]
    clean = df.dropna(subset=names)
    row = clean.agg(*_moment_aggs(names)).collect()[0]
    n, mean, com = _moments_from_row(row, len(names))
    if n == 0:
        raise ValueError("no complete rows to fit")
    return _solve(n, mean, com, list(features))


def fit_least_squares_leave_one_out(df: DataFrame, features: Sequence[str], label: str,
                                    fold: str) -> dict[int, LinearFit]:
    """For every fold f, the least-squares fit on all other folds. One pass computes the
    moments per fold; pooling them gives each training set's."""
    names = [*features, label]
    rows = df.dropna(subset=names).groupBy(fold).agg(*_moment_aggs(names)).collect()
    parts = {int(r[fold]): _moments_from_row(r, len(names)) for r in rows}
    fits = {}
    for f in parts:
        others = [parts[g] for g in parts if g != f]
        if others:
            fits[f] = _solve(*_pooled(others), list(features))
    return fits


@dataclass
class FoldMoments:
    """Co-moments of features and a label per fold, enough to fit and score least squares on
    any of the features without reading the rows again."""
    names: list[str]
    parts: dict[int, tuple[int, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str], label: str, fold: str) -> "FoldMoments":
        names = [*features, label]
        rows = df.dropna(subset=names).groupBy(fold).agg(*_moment_aggs(names)).collect()
        return cls(names, {int(r[fold]): _moments_from_row(r, len(names)) for r in rows})

    def r2(self, features: Sequence[str]) -> list[float]:
        """R² on each fold of the fit on all others; folds whose label is constant are left out."""
        at = [*(self.names.index(f) for f in features), len(self.names) - 1]
        parts = {f: (n, mean[at], com[np.ix_(at, at)]) for f, (n, mean, com) in self.parts.items()}
        scores = []
        for f, (n, mean, com) in sorted(parts.items()):
            others = [part for g, part in parts.items() if g != f]
            if not others or com[-1, -1] <= 0:
                continue
            fit = _solve(*_pooled(others), list(features))
            error = np.append(fit.coefficients, -1.0)  # prediction minus label, without the intercept
            sse = error @ com @ error + n * (error @ mean + fit.intercept) ** 2
            scores.append(1 - sse / com[-1, -1])
        return scores


# ---------------------------------------------------------------------------------------
# Gaussian naive Bayes from per-class moments
# ---------------------------------------------------------------------------------------
def fit_gaussian_nb(df: DataFrame, features: Sequence[str], label: str,
                    var_smoothing: float = 1e-9) -> DataFrame:
    """Class priors and per-class feature means and population variances plus
    eps = var_smoothing * (largest population variance of any feature over all rows).
    Columns (label, feature, prior, mean, variance)."""
    total = df.agg(F.count(F.lit(1)).alias("n"),
                   F.greatest(*[F.var_pop(_c(f)) for f in features]).alias("vmax")).select(
        F.struct("n", "vmax")).scalar()
    per = df.groupBy(_c(label).alias("label")).agg(
        F.count(F.lit(1)).alias("__nc"),
        *[F.avg(_c(f)).alias(f"__m{i}") for i, f in enumerate(features)],
        *[F.var_pop(_c(f)).alias(f"__v{i}") for i, f in enumerate(features)])
    eps = F.lit(float(var_smoothing)) * total["vmax"]
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f"__m{i}").alias("mean"),
                     (F.col(f"__v{i}") + eps).alias("variance")) for i, f in enumerate(features)]
    return (per.withColumn("prior", F.col("__nc") / total["n"])
            .select("label", "prior", F.explode(F.array(*rows)).alias("r"))
            .select("label", "r.feature", "prior", "r.mean", "r.variance"))


def nb_log_scores(params: DataFrame, features: Sequence[str]) -> dict:
    """Per-class log joint-likelihood expressions for scoring, built from the fitted
    parameters (a table of classes x features, a few rows)."""
    table = {}
    for r in params.collect():
        table.setdefault(r["label"], {"prior": r["prior"]})[r["feature"]] = (r["mean"], r["variance"])
    scores = {}
    for label, p in table.items():
        expr = F.lit(math.log(p["prior"]))
        for f in features:
            mean, var = p[f]
            expr = expr - 0.5 * (F.lit(math.log(2 * math.pi * var)) +
                                 (_c(f).cast("double") - F.lit(mean)) ** 2 / F.lit(var))
        scores[label] = expr
    return scores


# ---------------------------------------------------------------------------------------
# Linear classifiers by distributed Newton steps
# ---------------------------------------------------------------------------------------
@dataclass
class LinearClassifier:
    """Predicts 1 where ``score`` is above 0."""
    features: list[str]
    coefficients: list[float]
    intercept: float

    def score(self) -> Column:
        return sum((F.lit(w) * _c(f) for f, w in zip(self.features, self.coefficients)), F.lit(self.intercept))

    def terms(self, spark) -> DataFrame:
        return spark.createDataFrame([*zip(self.features, self.coefficients), ("intercept", self.intercept)],
                                     "term string, coefficient double")


def _signed_rows(df: DataFrame, features: Sequence[str], label: str, weight: Column) -> DataFrame:
    """Complete rows as columns x0, x1, ..., the last of them 1, with y = +1 or -1 and c."""
    xs = [_c(f).cast("double") for f in features] + [F.lit(1.0)]
    return df.select(*[x.alias(f"x{i}") for i, x in enumerate(xs)], F.when(_c(label) > 0, 1.0).otherwise(-1.0).alias("y"),
                     weight.cast("double").alias("c")).dropna()


def _margin(z: np.ndarray) -> Column:
    return F.col("y") * sum((F.lit(float(v)) * F.col(f"x{i}") for i, v in enumerate(z)), F.lit(0.0))


def _newton(rows: DataFrame, loss: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]], z: np.ndarray,
            tol: float, max_steps: int = 50) -> np.ndarray:
    """Minimize 0.5 |w|^2 + sum of c * loss(y (w.x + b)) from ``z`` = (w, b), b unpenalized.

    ``loss`` gives the loss and its first and second derivative by the margin. Each step is one
    pass over the rows: every task adds up the objective, its gradient and the small Hessian,
    and Spark adds up the tasks. A step that doesn't lower the objective is halved. Ends when a
    step moves no term by more than ``tol`` times the largest one, and raises an error if that
    doesn't happen."""
    k = len(z)
    reg = np.append(np.ones(k - 1), 0.0)
    names = [f"t{i}" for i in range(1 + k + k * k)]

    def evaluate(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(names))
            for batch in batches:
                *xs, y, c = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
                x = np.stack(xs, axis=1)
                value, slope, bend = loss(y * (x @ at))
                total += np.concatenate([[c @ value], x.T @ (c * y * slope), ((x * (c * bend)[:, None]).T @ x).ravel()])
            yield pa.record_batch([pa.array([v]) for v in total], names)

        total = np.array(rows.mapInArrow(add, ", ".join(f"{n} double" for n in names)).agg(*map(F.sum, names)).first(), float)
        return (0.5 * float(reg * at @ at) + total[0], reg * at + total[1:k + 1], np.diag(reg) + total[k + 1:].reshape(k, k))

    if rows.isEmpty():
        raise ValueError("no complete rows to fit")
    value, gradient, hessian = evaluate(z)
    for _ in range(max_steps):
        size = np.sqrt(np.maximum(np.diag(hessian), 1e-300))  # terms can differ by many orders of magnitude
        step = np.linalg.lstsq(hessian / np.outer(size, size), gradient / size, rcond=None)[0] / size
        new = evaluate(z - step)
        while not new[0] <= value + 1e-12 * abs(value) and np.abs(step).max() > tol * np.abs(z).max():
            step /= 2
            new = evaluate(z - step)
        z = z - step
        value, gradient, hessian = new
        if np.abs(step).max() <= tol * np.abs(z).max():
            return z
    raise RuntimeError(f"the fit did not converge in {max_steps} steps")


def _solution(features: Sequence[str], z: np.ndarray) -> LinearClassifier:
    return LinearClassifier(list(features), [float(v) for v in z[:-1]], float(z[-1]))


def fit_logistic(df: DataFrame, features: Sequence[str], label: str, c: float = 1.0,
                 max_steps: int = 50, times: str | None = None) -> LinearClassifier:
    """The minimizer of 0.5 |w|^2 + C * sum of log(1 + exp(-y (w.x + b))). A row counts as often
    as its column ``times`` says, or once."""
    def loss(m: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        p = np.exp(-np.logaddexp(0, m))
        return np.logaddexp(0, -m), -p, p * (1 - p)

    rows = _signed_rows(df, features, label, _c(times) * F.lit(float(c)) if times else F.lit(c)).persist()
    try:
        return _solution(features, _newton(rows, loss, np.zeros(len(features) + 1), 1e-10, max_steps))
    finally:
        rows.unpersist()


def _reduced_svm_dual(g: np.ndarray, s: float, xm: np.ndarray, ym: np.ndarray, cm: np.ndarray, beta: np.ndarray,
                      tol: float = 1e-10, max_iter: int = 200000):
    """Exact solution of the SVM dual restricted to the rows near the margin, the others
    fixed (violators contribute g = sum c y x and s = sum c y), from a near-optimal ``beta``.
    Pairwise updates keep sum(beta y) = -s inside the boxes 0 <= beta <= c. Returns (w, b) or
    None."""
    beta = beta.copy()
    need = -s - beta @ ym
    for j in range(len(ym)):                     # make the start meet the equality
        room = cm[j] - beta[j] if ym[j] * need > 0 else beta[j]
        take = min(room, abs(need))
        beta[j] += take * np.sign(need) * ym[j]
        need -= take * np.sign(need)
    if abs(need) > 1e-9 * max(1.0, abs(s)):
        return None
    w = g + (beta * ym) @ xm
    sq = (xm * xm).sum(1)
    for _ in range(max_iter):
        f = ym * (1.0 - ym * (xm @ w))               # y_k times the dual gradient
        up = ((ym > 0) & (beta < cm)) | ((ym < 0) & (beta > 0))
        low = ((ym > 0) & (beta > 0)) | ((ym < 0) & (beta < cm))
        if not up.any() or not low.any():
            break
        i = np.flatnonzero(up)[np.argmax(f[up])]
        j = np.flatnonzero(low)[np.argmin(f[low])]
        gap = f[i] - f[j]
        if gap <= tol:
            break
        curv = sq[i] + sq[j] - 2.0 * xm[i] @ xm[j]
        t = gap / curv if curv > 1e-15 else np.inf
        t = min(t, (cm[i] - beta[i]) if ym[i] > 0 else beta[i],
                beta[j] if ym[j] > 0 else (cm[j] - beta[j]))
        beta[i] += ym[i] * t
        beta[j] -= ym[j] * t
        w = w + t * (xm[i] - xm[j])
    free = (beta > 1e-12) & (beta < cm - 1e-12)
    if free.any():
        b = float(np.mean(ym[free] - xm[free] @ w))
    else:
        f = ym - xm @ w
        b = float(0.5 * (f.max() + f.min())) if len(f) else 0.0
    return w, b


def _exact_at_margin(rows: DataFrame, z: np.ndarray, width: float, max_points: int) -> np.ndarray | None:
    """The SVM's exact minimizer from ``z``, that of the loss rounded off by ``width``, if all
    rows more than three times as far from the margin keep their side, and at most
    ``max_points`` different points lie nearer."""
    k, band = len(z), 3 * width
    m, one = _margin(z), F.lit(1.0)
    near = (rows.where(F.abs(m - one) <= band).groupBy(*[f"x{i}" for i in range(k)], "y").agg(F.sum("c").alias("c"))
            .limit(max_points + 1).collect())
    if not near or len(near) > max_points:
        return None
    inside = F.when(m < one - band, F.col("c") * F.col("y")).otherwise(0.0)
    fixed = np.array(rows.agg(*[F.sum(inside * F.col(f"x{i}")) for i in range(k)]).first(), float)
    points = np.array(near, float)
    x, y, c = points[:, :k], points[:, k], points[:, k + 1]
    share = np.clip((1 - y * (x @ z) + width) / (2 * width), 0, 1)
    solved = _reduced_svm_dual(fixed[:-1], fixed[-1], x[:, :-1], y, c, c * share)
    if solved is None:
        return None
    found = np.append(*solved)
    new = _margin(found)
    moved = rows.select(F.count_if(((m < one - band) & (new > one + 1e-9)) | ((m > one + band) & (new < one - 1e-9)))).first()[0]
    return None if moved else found


def fit_linear_svm(df: DataFrame, features: Sequence[str], label: str, weight: str, c: float = 1.0,
                   max_points: int = 500) -> LinearClassifier:
    """The minimizer of 0.5 |w|^2 + C * sum of weight * max(0, 1 - y (w.x + b)).

    The kink of the loss is first rounded off and the smooth problem solved by Newton steps over
    all rows. The rounding is then narrowed, each solution starting the next, until at most
    ``max_points`` different points lie near the margin, however many rows there are. Which of
    them lie on it is settled exactly, and a last pass makes sure that all other rows keep their
    side. Raises an error if that never holds."""
    rows = _signed_rows(df, features, label, _c(weight) * F.lit(float(c))).persist()
    z, width = np.zeros(len(features) + 1), 1.0
    try:
        while width > 1e-12:
            def loss(m: np.ndarray, width: float = width) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                share = np.clip((1 - m + width) / (2 * width), 0, 1)
                bent = np.abs(1 - m) < width
                return np.where(bent, width * share * share, np.maximum(1 - m, 0)), -share, bent / (2 * width)

            z = _newton(rows, loss, z, 1e-2 * width)
            exact = _exact_at_margin(rows, z, width, max_points) if width < 1 else None
            if exact is not None:
                return _solution(features, exact)
            width /= 10
        raise RuntimeError("the support vector fit did not converge")
    finally:
        rows.unpersist()


# ---------------------------------------------------------------------------------------
# Trees and forests
# ---------------------------------------------------------------------------------------
def tree_classifier(max_depth: int = 30, max_bins: int = 256, seed: int = 42,
                    min_leaf: int = 1, features_col: str = "features", label: str = "label",
                    weight_col: str | None = None) -> DecisionTreeClassifier:
    """A Gini tree grown until leaves are pure (MLlib caps depth at 30); ``max_bins``
    bounds the split candidates per feature. Each row's node id is cached between
    levels instead of re-walking the tree, which matters for deep trees."""
    t = DecisionTreeClassifier(featuresCol=features_col, labelCol=label, maxDepth=max_depth,
                               maxBins=max_bins, minInstancesPerNode=min_leaf, impurity="gini",
                               seed=seed, maxMemoryInMB=1024, cacheNodeIds=True)
    return t.setWeightCol(weight_col) if weight_col else t


def forest_classifier(n_trees: int = 100, max_depth: int = 30, max_bins: int = 256,
                      seed: int = 42, min_leaf: int = 1, features_col: str = "features",
                      label: str = "label", weight_col: str | None = None,
                      subset: str = "sqrt") -> RandomForestClassifier:
    """Random forest: bootstrap per tree, ``subset`` features considered per split."""
    rf = RandomForestClassifier(featuresCol=features_col, labelCol=label, numTrees=n_trees,
                                maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=min_leaf,
                                impurity="gini", featureSubsetStrategy=subset, seed=seed,
                                bootstrap=True, subsamplingRate=1.0, maxMemoryInMB=1024,
                                cacheNodeIds=True)
    return rf.setWeightCol(weight_col) if weight_col else rf


def fit_model(estimator, df: DataFrame):
    """Fit and return the model without its training summary. The summary keeps a
    reference to the session, which must not travel inside the model's prediction
    closures to the executors."""
    model = estimator.fit(df)
    return model.copy() if hasattr(model, "copy") else model


def importances(model, names: Sequence[str]) -> list[tuple[str, float]]:
    """Impurity importances under the model's own feature names."""
    vec = model.featureImportances.toArray()
    return [(n, float(v)) for n, v in zip(names, vec)]


# ---------------------------------------------------------------------------------------
# Ensembles
# ---------------------------------------------------------------------------------------
def with_bootstrap_samples(df: DataFrame, members: int, tasks: int = 32) -> DataFrame:
    """The different rows of ``df`` with columns ``times_0``, ``times_1``, ...: how often each
    member's bootstrap sample takes a row. The samples repeat, whatever the partitioning."""
    names = [f"times_{i}" for i in range(members)]
    every = [*df.columns, *names]

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = None
        for batch in batches:
            *columns, n, task = batch.columns
            if random is None and batch.num_rows:
                random = [np.random.default_rng([i, task[0].as_py()]) for i in range(members)]
            yield pa.record_batch([*columns, *[pa.array(r.poisson(n.to_numpy())) for r in random or [np.random] * members]], every)

    counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n")).repartition(tasks, *df.columns)
    drawn = counts.sortWithinPartitions(*df.columns).withColumn("__task", F.spark_partition_id())
    return drawn.mapInArrow(draw, df.withColumns({n: F.lit(0).cast("bigint") for n in names}).schema)


def majority_vote(votes: Sequence[Column]) -> Column:
    """1 when more than half of the 0/1 ``votes`` are 1, else 0."""
    total = sum(votes[1:], votes[0])
    return F.when(total * 2 > len(votes), 1).otherwise(0)
