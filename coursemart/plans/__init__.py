"""End-to-end pipelines that refresh the layers in dependency order."""
