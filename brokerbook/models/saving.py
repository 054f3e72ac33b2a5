"""Model persistence. Models are staged and then committed, so readers never see a partial write."""

from pyspark.ml import PipelineModel

from brokerbook.sources.location import Location
from brokerbook.sources.outputs import wait_for_swap, commit_staged


def save_model(model: PipelineModel, location: Location) -> None:
    staging = location.draft()
    model.save(staging.path)
    commit_staged(staging, location)


def load_model(location: Location) -> PipelineModel:
    """Load the most recently saved model."""
    return PipelineModel.load(wait_for_swap(location).path)
