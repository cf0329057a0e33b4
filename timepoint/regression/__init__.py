"""Linear regression models of lateness.

The data is aggregated once into per-fold sufficient statistics (sums of products). All fitting,
scoring and cross-validation reuse those statistics, so additional fits need no extra data scans.

Modules, in suggested reading order:

- ``features``, ``ordinals``, ``levels``: feature definitions and fitted encoder state
- ``sums``: aggregation of the sufficient statistics
- ``equations``: the normal equations built from them; ``solver`` is the distributed solver
- ``training``: fitting and scoring on any set of folds; ``model`` holds the fitted model
- ``selection``, ``studies``, ``diagnostics``: model selection, experiments and diagnostics
- ``encoding``: the same features as vectors, for use with other estimators
"""
