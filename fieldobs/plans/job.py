"""What all jobs share."""

import logging
import time
from collections.abc import Callable, Mapping
from functools import wraps
from typing import ParamSpec, TypeVar

from fieldobs.sources import inputs

log = logging.getLogger("fieldobs")

_INPUT_PATH_ARGS = {
    *inputs.INPUTS_BY_NAME,
    "source",
    "revised_list",
    "store",
    "data_dir",
}

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")


def job(run: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Log how long a job took, or the error that it failed with; the error is raised again."""

    @wraps(run)
    def reported(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        started = time.monotonic()
        try:
            _check_no_input_in_output(kwargs)
            result = run(*args, **kwargs)
        except Exception as error:
            log.error(
                "%s failed after %.1f s: %s",
                run.__name__,
                time.monotonic() - started,
                error,
            )
            raise
        log.info("%s finished in %.1f s", run.__name__, time.monotonic() - started)
        return result

    return reported


def _check_no_input_in_output(arguments: Mapping[str, object]) -> None:
    """Spark clears an output before it reads, so an input inside the output would be lost."""
    for output in filter(
        None, map(arguments.get, ("output", "quarantine", "withheld"))
    ):
        for name, value in arguments.items():
            if name in _INPUT_PATH_ARGS and f"{value}/".startswith(
                f"{str(output).rstrip('/')}/"
            ):
                raise ValueError(f"The output {output} would replace the input {value}")
