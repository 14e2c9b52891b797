"""Data-parallel training: tasks compute gradients and Spark aggregates them."""
