"""Helpers that prepare temporary inputs for several queries."""

from karmalens.clustering.fit import Fit
from karmalens.clustering.model import save_model
from karmalens.plans.chain import DumpPaths
from karmalens.sources.scratch import create_scratch_dir
from karmalens.sources.site import Site


def extract_all_dumps(site: Site) -> DumpPaths:
    """Extract the four archived dumps to directories of text files and return their paths."""
    return DumpPaths(*site.unpack_dumps("users", "posts", "badges", "catalog"))


def save_model_to_temp_dir(site: Site, fit: Fit) -> str:
    """Save the fitted centroids as the first version in a new model directory and return its path."""
    model_dir = create_scratch_dir(site.spark, "model")
    save_model(site.spark, fit.model, model_dir)
    return model_dir
