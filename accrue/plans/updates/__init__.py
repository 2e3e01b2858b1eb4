"""Jobs that apply the update feeds and analyze late-arriving revenue."""
