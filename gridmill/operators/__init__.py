"""DataFrame -> DataFrame steps of a load: selection, tabs, manifest, normalisation, keys, merge, audits."""
