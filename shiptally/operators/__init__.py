"""DataFrame-to-DataFrame operators of the comparison: layouts, canonical invoices,
the register, the two joins and the list of rejected inputs."""
