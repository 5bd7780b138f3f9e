"""Messages and predicates for the event types in the login log."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

# The text that the service stores in `login_logs.message` for each logged outcome.
LOG_MESSAGES = {
    "unknown_email": "Email inexistant",
    "disabled": "Compte désactivé",
    "wrong_password": "Mot de passe incorrect",
    "logged_in": "Connexion réussie",
    "logged_out": "Déconnexion",
}


def log_message() -> Column:
    """Return the log message for the row's `outcome`, or null if that outcome is not logged."""
    outcome = col("outcome")
    return coalesce(
        *(when(outcome == name, message) for name, message in LOG_MESSAGES.items())
    )


def is_login() -> Column:
    """Return true for a successful login. `success` alone is not enough because logouts also set it."""
    return col("success") & (col("message") == LOG_MESSAGES["logged_in"])


def is_logout() -> Column:
    """Return true for a successful logout."""
    return col("success") & (col("message") == LOG_MESSAGES["logged_out"])


def is_failure() -> Column:
    """Return true for a failed attempt, regardless of its message."""
    return ~col("success")
