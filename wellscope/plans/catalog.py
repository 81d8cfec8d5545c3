"""Job names for the command line: every ready-made job by name."""

from __future__ import annotations

from wellscope.plans import decline, exports, ingest, portfolio, questions, runs, stored, surveillance

MODULES = [stored, decline, surveillance, portfolio, ingest, exports, questions, runs]

# Helpers in the job modules that are not jobs themselves.
_NOT_JOBS = {"late_upload_corrections_of", "run_analysis"}


def jobs() -> dict:
    """``{name: function(spark, data_dir) -> DataFrame}`` for every public job."""
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and name not in _NOT_JOBS
                    and getattr(fn, "__module__", None) == module.__name__ and name.islower()):
                out[name] = fn
    return out
