"""Enrich branch diffs with the files that reference the changed files, and build text model prompts from them."""
