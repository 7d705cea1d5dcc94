"""Compile a chat template by constant-folding its AST and converting the result to closures.

A template consists of an opening section, one loop over `messages` and a closing section. The loop
body can access the message (`role`, `content`) and `loop` (`index`, `index0`, `first`, `last`,
`length`), and its assignments are scoped to the current iteration. Messages are therefore
independent, so a conversation of any length can be rendered in separate chunks.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from funnelhouse.llm.template_syntax import (
    Apply,
    Assign,
    Body,
    Branch,
    Conditional,
    Constant,
    Expression,
    Generation,
    MessageLoop,
    Name,
    Output,
    Statement,
    TemplateError,
    to_text,
    parse,
)

Scope = dict[str, object]
# During constant folding, a defined name maps to a `Constant` if known, otherwise to its `Name`.
StaticBindings = dict[str, Constant | Name]


@dataclass
class RenderBuffer:
    """Rendered text and the code point spans written by `generation` blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        """Append text to the buffer."""
        self.pieces.append(text)
        self.length += len(text)


Renderer = Callable[[Scope, RenderBuffer], None]


@dataclass(frozen=True)
class Template:
    """A compiled template."""

    constants: Scope
    opening: Renderer
    message_name: str
    each_message: Renderer
    closing: Renderer

    def render(
        self, messages: Iterable[dict], start_index: int, total_messages: int
    ) -> RenderBuffer:
        """Render a chunk of a conversation of length `total_messages`, starting at `start_index`."""
        scope = dict(self.constants)
        buffer = RenderBuffer()
        self.opening(scope, buffer if start_index == 0 else RenderBuffer())
        index = start_index
        for message in messages:
            loop = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index + 1 == total_messages,
                "length": total_messages,
            }
            self.each_message(
                {**scope, "loop": loop, self.message_name: message}, buffer
            )
            index += 1
        if index == total_messages:
            self.closing(scope, buffer)
        return buffer


def compile_template(source: str, constants: Mapping[str, object]) -> Template:
    """Compile a template, exposing `constants` as template variables."""
    body = parse(source)
    loop_indices = [
        index
        for index, statement in enumerate(body)
        if isinstance(statement, MessageLoop)
    ]
    if not loop_indices:
        raise TemplateError(
            "a template needs a loop over messages outside all other blocks"
        )
    loop_index = loop_indices[0]
    loop = body[loop_indices[0]]
    bindings: StaticBindings = {
        name: Constant(value) for name, value in constants.items()
    }
    opening = fold_constants(body[:loop_index], bindings)
    loop_body = fold_constants(
        loop.body, bindings | {name: Name(name) for name in ("loop", loop.name)}
    )
    closing = fold_constants(body[loop_index + 1 :], bindings)
    return Template(
        dict(constants),
        _compile_body(opening),
        loop.name,
        _compile_body(loop_body),
        _compile_body(closing),
    )


def fold_constants(body: Body, bindings: StaticBindings) -> Body:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literal output.

    Updates `bindings` in place.
    """
    folded: list[Statement] = []
    for statement in body:
        for simplified in _fold_statement(statement, bindings):
            match folded[-1:], simplified:
                case [Output(Constant(previous))], Output(Constant(current)):
                    folded[-1] = Output(Constant(to_text(previous) + to_text(current)))
                case _:
                    folded.append(simplified)
    return tuple(folded)


def _fold_statement(statement: Statement, bindings: StaticBindings) -> Body:
    match statement:
        case Output(value):
            return (Output(_fold_expression(value, bindings)),)
        case Assign(name, value):
            value = _fold_expression(value, bindings)
            bindings[name] = value if isinstance(value, Constant) else Name(name)
            return (Assign(name, value),)
        case Generation(body):
            return (Generation(fold_constants(body, bindings)),)
        case Branch(test, then, otherwise):
            test = _fold_expression(test, bindings)
            if isinstance(test, Constant):
                return fold_constants(then if test.value else otherwise, bindings)
            then_bindings = dict(bindings)
            else_bindings = dict(bindings)
            branch = Branch(
                test,
                fold_constants(then, then_bindings),
                fold_constants(otherwise, else_bindings),
            )
            for name in then_bindings | else_bindings:
                if then_bindings.get(name) is not else_bindings.get(name):
                    bindings[name] = Name(name)
            return (branch,)
    raise TemplateError(
        "a template has only one loop over messages, outside all other blocks"
    )


def _fold_expression(expression: Expression, bindings: StaticBindings) -> Expression:
    match expression:
        case Name(name):
            if name not in bindings:
                raise TemplateError(f"{name!r} is not defined")
            return bindings[name]
        case Conditional(test, then, otherwise):
            test = _fold_expression(test, bindings)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise, bindings)
            return Conditional(
                test,
                _fold_expression(then, bindings),
                _fold_expression(otherwise, bindings),
            )
        case Apply(function, arguments):
            arguments = tuple(
                _fold_expression(argument, bindings) for argument in arguments
            )
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Apply(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(str(error)) from error
    return expression


def _compile_body(body: Body, generating: bool = False) -> Renderer:
    renderers = [_compile_statement(statement, generating) for statement in body]

    def render(scope: Scope, buffer: RenderBuffer) -> None:
        for renderer in renderers:
            renderer(scope, buffer)

    return renderers[0] if len(renderers) == 1 else render


def _compile_statement(statement: Statement, generating: bool) -> Renderer:
    match statement:
        case Output(value):
            evaluate = _compile_expression(value)
            return lambda scope, buffer: buffer.write(to_text(evaluate(scope)))
        case Assign(name, value):
            evaluate = _compile_expression(value)
            return lambda scope, _: scope.update({name: evaluate(scope)})
        case Branch(test, then, otherwise):
            condition = _compile_expression(test)
            if_true = _compile_body(then, generating)
            if_false = _compile_body(otherwise, generating)
            return lambda scope, buffer: (if_true if condition(scope) else if_false)(
                scope, buffer
            )
        case Generation(body):
            render_body = _compile_body(body, generating=True)
            return render_body if generating else _with_generation_span(render_body)


def _with_generation_span(render_body: Renderer) -> Renderer:
    def render(scope: Scope, buffer: RenderBuffer) -> None:
        start = buffer.length
        render_body(scope, buffer)
        if buffer.length > start:
            buffer.generated.append((start, buffer.length))

    return render


def _compile_expression(expression: Expression) -> Callable[[Scope], object]:
    match expression:
        case Constant(value):
            return lambda _: value
        case Name(name):
            return lambda scope: scope.get(name)
        case Conditional(test, then, otherwise):
            condition, if_true, if_false = map(
                _compile_expression, (test, then, otherwise)
            )
            return lambda scope: if_true(scope) if condition(scope) else if_false(scope)
        case Apply(function, arguments):
            evaluators = [_compile_expression(argument) for argument in arguments]
            return lambda scope: function(*[evaluate(scope) for evaluate in evaluators])
