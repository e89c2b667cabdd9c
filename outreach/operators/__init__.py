"""DataFrame-to-DataFrame transformations. Storage paths are handled by `outreach.plans`."""
