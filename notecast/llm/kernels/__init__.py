"""The steps that run inside tasks, each on one batch, block or record of bounded size."""
