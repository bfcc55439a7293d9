"""Plan-versus-actual, completion and damage reporting for scheduled transport, built on Spark."""

__version__ = "0.1.0"
