"""Table builders, pipelines and analytics over the football inputs."""
