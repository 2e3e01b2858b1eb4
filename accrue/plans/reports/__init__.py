"""Jobs that publish the revenue report and audit its inputs."""
