"""Exceptions that iterative fits raise instead of returning an unconverged model."""


class NotConvergedError(RuntimeError):
    """The fit did not converge within the maximum number of iterations."""
